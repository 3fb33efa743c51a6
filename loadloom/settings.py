"""Per-deployment forecast settings and the column names derived from them."""

import json
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime

METRO_MARKER = "Métropole"
TOTAL_SERIES = "France"
FORECAST_PREFIX = "pred_"

# Residual model features other than the weather measures, in model input order.
METRO_FEATURES = ("mois_de_l_annee", "ratio")
HOLIDAY_FLAGS = ("vacances_zone_a", "vacances_zone_b", "vacances_zone_c")
CYCLIC_FEATURES = ("cyclic_hour", "cyclic_day", "cyclic_week", "cyclic_month")
DAY_FLAGS = ("is_saturday", "is_sunday", "is_winter")
TARGET = "residual"


@dataclass(frozen=True)
class Settings:
    """Configuration for building features and forecasts from the raw tables.

    Attributes:
        cutoff: The last timestamp of the history. Later timestamps are forecast.
        weather_measures: Weather columns of the station observations, used as model features.
        site_measures: Columns that describe the station's site. They are preprocessed but not used for training.
        max_missing_pct: A measure is dropped for a region if its percentage of missing readings exceeds this.
        fill_limit: Maximum number of rows to fill after a reading in a metro's weather.
        holidays_from: The first date for which the school holiday calendar is considered reliable.
        zero_fill: Aggregate a region's load like its weather: multiply it by the station weights and replace
            null sums with 0. This biases the baseline low and exists only to reproduce legacy results.
        date_title: If set, the template is read from a CSV with this date column header instead of a table.
    """

    cutoff: datetime = datetime(2021, 12, 31, 22, 30, tzinfo=UTC)
    weather_measures: tuple[str, ...] = (
        "temp_c",
        "humidity",
        "wind_ms",
        "pressure_hpa",
        "cloud_pct",
    )
    site_measures: tuple[str, ...] = ("altitude",)
    max_missing_pct: int = 15
    fill_limit: int = 10
    holidays_from: date = date(2017, 2, 13)
    zero_fill: bool = False
    date_title: str | None = None

    def __post_init__(self):
        if self.cutoff.tzinfo is None:
            raise ValueError("the cutoff needs a time zone")
        invalid_names = [
            name
            for name in self.measures
            if not (name.isascii() and name.isidentifier())
        ]
        if invalid_names:
            raise ValueError(f"measures must have plain column names: {invalid_names}")

    def to_json(self) -> str:
        return json.dumps(
            asdict(self), default=lambda value: value.isoformat(), indent=2
        )

    @classmethod
    def from_json(cls, text: str) -> "Settings":
        """Parse settings from JSON, using the defaults for omitted fields."""
        parsers = {
            "cutoff": datetime.fromisoformat,
            "holidays_from": date.fromisoformat,
            "weather_measures": tuple,
            "site_measures": tuple,
        }
        values = json.loads(text)
        return cls(
            **values
            | {
                name: parse(values[name])
                for name, parse in parsers.items()
                if name in values
            }
        )

    @property
    def measures(self) -> tuple[str, ...]:
        return self.weather_measures + self.site_measures

    @property
    def features(self) -> tuple[str, ...]:
        """All feature columns that a series may use, in model input order."""
        calendar_features = HOLIDAY_FLAGS + CYCLIC_FEATURES + DAY_FLAGS
        return (*self.weather_measures, *METRO_FEATURES, *calendar_features, "baseline")
