"""Synthetic input tables for the tests, including deliberately malformed lines and out-of-range values."""

import math
import random
from datetime import date, timedelta
from itertools import count, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loadloom.settings import HOLIDAY_FLAGS, Settings
from tests.support import utc_time

NAN = float("nan")
MEASURES = Settings().measures

NORTH_REGION = 'Nord, "Haut"/Bas + 100%'
SOUTH_REGION = "_Île d'Été." + " Très Longue Côte" * 14
NO_WEATHER_REGION = "Sans Météo"
MIXED_REGION = "Vallée Mixte"
CITY = "Métropole d'Ys"
TWIN = "Ker Métropole"
MUTE = "Métropole Muette"

_INSTANT = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_REAL = pa.float64()
_INT = pa.int32()
_LONG = pa.int64()
_CENSUS_COUNT_TYPES = {
    "nbarr": _INT,
    "nbcan": _INT,
    "nbcom": _INT,
    "pmun": _LONG,
    "ptot": _LONG,
}
_LAYER_TYPE = pa.struct(
    dict.fromkeys(
        ("weight", "bias", "gamma", "beta", "run_mean", "run_var"),
        pa.list_(pa.float32()),
    )
)
COLUMNS = {
    "weather_obs": {
        "obs_id": _LONG,
        **dict.fromkeys(("date_utc", "received_at"), _INSTANT),
        **dict.fromkeys(
            ("numer_sta", "code_dep", "nom_reg", "code_reg", "temps_present"), _TEXT
        ),
        **dict.fromkeys((*MEASURES, "latitude", "longitude"), _REAL),
        **dict.fromkeys(("mois_de_l_annee", "dd"), _INT),
    },
    "load_history": {
        "load_id": _LONG,
        "series": _TEXT,
        "load_mw": _REAL,
        **dict.fromkeys(("date_utc", "received_at"), _INSTANT),
    },
    "load_files": {
        "file_id": _LONG,
        "line_no": _INT,
        "file_name": _TEXT,
        "line_text": _TEXT,
    },
    "departments": {
        **dict.fromkeys(("coddep", "dep", "codreg", "reg"), _TEXT),
        **_CENSUS_COUNT_TYPES,
    },
    "region_census": {"codreg": _TEXT, "reg": _TEXT, **_CENSUS_COUNT_TYPES},
    "covered_departments": {"coddep": _TEXT},
    "metro_stations": dict.fromkeys(("metro", "nom_reg", "numer_sta"), _TEXT),
    "saved_models": {
        "series": _TEXT,
        "saved_at": _INSTANT,
        "feature_names": pa.list_(_TEXT),
        "layers": pa.list_(_LAYER_TYPE),
    },
    "school_holidays": {
        "date_day": pa.date32(),
        **dict.fromkeys(HOLIDAY_FLAGS, pa.bool_()),
    },
    "forecast_horizon": {"date_utc": _INSTANT},
    "forecast_template": {
        "row_no": _LONG,
        "date_text": _TEXT,
        "remark": _TEXT,
        "pred_france": _REAL,
    },
    "orders": {
        "o_custkey": _LONG,
        "o_totalprice": _REAL,
        "o_orderdate": pa.timestamp("us"),
    },
    "customer": {"c_custkey": _LONG, "c_nationkey": _INT},
    "nation": {"n_nationkey": _INT, "n_regionkey": _INT},
    "region": {"r_regionkey": _INT, "r_name": _TEXT},
}

# Covers the same two days of ISO week 1 in three years, week 53, both DST transitions, and the cutoff.
_HISTORY_PERIODS = {
    "2019-01-01": 96,
    "2019-12-31": 96,
    "2021-01-05": 96,
    "2021-01-02": 8,
    "2021-03-27 22:00": 10,
}
_HISTORY_PERIODS |= {"2021-10-30 21:00": 12, "2021-12-31 21:00": 4}
HISTORY = sorted(
    utc_time(start, step)
    for start, length in _HISTORY_PERIODS.items()
    for step in range(length)
)
HORIZON = [utc_time("2021-12-31 22:30", step) for step in range(3)] + [
    utc_time("2022-01-04", step) for step in range(30)
]


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write dict or tuple rows to one Parquet file per input table. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, columns in COLUMNS.items():
        rows = [
            row if isinstance(row, dict) else dict(zip(columns, row))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def _temperature(ts) -> float:
    return 12 + 7 * math.sin(ts.timestamp() / 20_000) + ts.year % 3


def _make_weather_reports(rng: random.Random) -> list[dict]:
    stations = [
        ("001", "01", NORTH_REGION, 1),
        ("01", "01", NORTH_REGION, 6),
        ("002", "2A", NORTH_REGION, 2),
        ("003", None, NORTH_REGION, 3),
        ("004", "1", SOUTH_REGION, 2),
        ("005", "99", SOUTH_REGION, 25),
        ("006", "05", MIXED_REGION, 2),
        ("007", "06", "Sans Charge", 9),
        ("008", "01", None, 11),
    ]
    ids, reports = count(), []
    for station, department, region, stride in stations:
        for index, ts in enumerate(sorted({*HISTORY, *HORIZON})[::stride]):
            if station == "002" and (index < 7 or 30 < index < 45):
                continue
            values = [_temperature(ts), 70.0, 6.0, 1010.0, 50.0]
            values = [round(value + rng.uniform(-1, 1), 1) for value in values] + [
                100.0 * stride
            ]
            report = {
                name: rng.choices([v, None, NAN], [96, 2, 2])[0]
                for name, v in zip(MEASURES, values)
            }
            if region == SOUTH_REGION and index % 3 == 0:
                report["cloud_pct"] = None
            ts += timedelta(seconds=rng.choices([0, 0.000001, 600], [94, 3, 3])[0])
            reports.append(
                {
                    **report,
                    "obs_id": next(ids),
                    "date_utc": ts,
                    "received_at": ts + timedelta(minutes=rng.randint(-5, 90)),
                    "numer_sta": station,
                    "code_dep": "2A" if station == "01" and index > 25 else department,
                    "nom_reg": region,
                    "mois_de_l_annee": ts.month,
                }
            )
    corrections = [
        {"temp_c": None},
        {"humidity": 140.0},
        {"pressure_hpa": 12.0},
        {"nom_reg": MIXED_REGION},
        {"nom_reg": None},
        {},
    ]
    for report in rng.sample(reports, 90):
        received_at = report["received_at"] + timedelta(days=rng.choice([-200, 1, 300]))
        reports.append(
            {
                **report,
                **rng.choice(corrections),
                "obs_id": next(ids),
                "received_at": received_at,
            }
        )
    original_report = next(report for report in reports if report["numer_sta"] == "004")
    reports.append(
        {
            **original_report,
            "obs_id": next(ids),
            "nom_reg": None,
            "received_at": utc_time("2022-12-01"),
        }
    )
    reports += reports[::17] + reports[::51]
    return rng.sample(reports, len(reports))


def _make_load_records(rng: random.Random) -> list[dict]:
    ids, records = count(), []
    for scale, series in enumerate(
        (
            CITY,
            TWIN,
            MUTE,
            "Métropole Oubliée",
            NORTH_REGION,
            SOUTH_REGION,
            NO_WEATHER_REGION,
            MIXED_REGION,
        ),
        start=1,
    ):
        for ts in HISTORY + [
            utc_time("2019-01-01 00:00:20"),
            utc_time("2021-01-05 03:10"),
        ]:
            load = round(
                scale * (100 + 4 * max(0, 15 - _temperature(ts)) + ts.hour % scale)
                + rng.gauss(0, 3)
            )
            if rng.random() < 0.98:
                value = rng.choices(
                    [load, None, NAN, 0, -load, 9 * load], [930, 30, 20, 5, 5, 10]
                )[0]
                received_at = ts + timedelta(minutes=rng.randint(0, 50))
                record = {
                    "series": series,
                    "date_utc": ts,
                    "load_mw": value,
                    "received_at": received_at,
                }
                records.append({"load_id": next(ids), **record})
    for record in rng.sample(records, 200):
        received_at = min(
            record["received_at"] + timedelta(days=rng.choice([-400, 1, 400])),
            utc_time("2022-11-30"),
        )
        records.append(
            {
                **record,
                "load_id": next(ids),
                "load_mw": rng.choice([None, 500]),
                "received_at": received_at,
            }
        )
    records.append(
        {
            **records[0],
            "load_id": next(ids),
            "load_mw": 123.5,
            "received_at": utc_time("2023-02-01"),
        }
    )
    records.append(
        {
            **records[0],
            "load_id": next(ids),
            "series": "métropole vide",
            "load_mw": None,
        }
    )
    records += records[::23]
    return rng.sample(records, len(records))


def _make_load_files() -> list[tuple]:
    initial_lines = [
        '\ufeffdate,"Nord, ""Haut""/Bas + 100%",Sans Météo,Inconnue,Sans Météo\r',
        "2021-10-31 02:30:00+02:00,1,2.50,-3,4\r",
        '"2021-10-31T02:30:00+01:00",NA,,"7",8',
        '2019-01-01 00:00:00,"812,5",1e3, 5,12.',
        "2019-01-01T00:30:00Z,.5,+1,٣,NaN",
        "2019-01-01 01:00:00-03:30,1,2,3,4",
        "\r",
        "",
        "2021-02-30 00:00:00,1,2,3,4",
        "2021-01-01 24:00:00,1,2,3,4",
        "2021-01-01,1,2,3,4",
        "2021-01-01 00:00:00,1,2,3",
        '2021-01-01 00:00:00,"1,2,3,4',
    ]
    correction_lines = [
        "date,Sans Météo",
        "2021-10-31 00:30:00,NA",
        "2021-10-31 01:30:00,9",
    ]
    files = {7: initial_lines, 3: initial_lines, 9: correction_lines, 11: ["date"]}
    rows = [
        (file_id, line_no, "relevé.csv", text)
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines)
    ]
    return [*rows, (5, 1, "sans entête.csv", "2021-01-01 00:00:00,1")]


def random_network(rng: random.Random, widths: list[int]) -> list[dict]:
    """Generate random layers in the saved-model format for the given input, hidden and output widths."""

    def sample_uniform(size: int, low: float = -1) -> list[float]:
        return [rng.uniform(low, 1) for _ in range(size)]

    layers = [
        {"weight": sample_uniform(fan_in * width), "bias": sample_uniform(width)}
        for fan_in, width in pairwise(widths)
    ]
    for layer, width in zip(layers[:-1], widths[1:]):
        layer.update(
            gamma=sample_uniform(width),
            beta=sample_uniform(width),
            run_mean=sample_uniform(width),
            run_var=sample_uniform(width, 0.2),
        )
    return layers


def _make_saved_models(rng: random.Random) -> list[tuple]:
    model_specs = {
        NORTH_REGION: (["baseline", "temp_c", "is_sunday", "cyclic_hour"], [5, 3]),
        SOUTH_REGION: (["humidity", "vacances_zone_b"], []),
        MIXED_REGION: (["ratio", "temp_c"], [4]),
        CITY: (["temp_c", "residual"], [2]),
        MUTE: (["baseline"], [2]),
        "Disparue": (["temp_c"], [2]),
    }
    return [
        (
            series,
            utc_time("2022-01-01"),
            feature_names,
            random_network(rng, [len(feature_names), *hidden_widths, 1]),
        )
        for series, (feature_names, hidden_widths) in model_specs.items()
    ]


def make_edge_case_tables() -> dict[str, list]:
    rng = random.Random(7)
    calendar_dates = sorted(
        {ts.date() for ts in HISTORY + HORIZON} - {date(2021, 3, 28)}
    )
    order_dates = [
        utc_time("1994-12-20", 47 * step).replace(tzinfo=None) for step in range(2500)
    ] + [None]
    return {
        "weather_obs": _make_weather_reports(rng),
        "load_history": _make_load_records(rng),
        "load_files": _make_load_files(),
        "departments": [
            ("01", ' Haut; "Pays" ', "R1", NORTH_REGION, 1, None, 3, 290, 300),
            ("2A", "NA", "R1", NORTH_REGION, 1, 2, 3, 90, 100),
            ("2a", "", "R1", NORTH_REGION, 1, 2, 3, 50, 55),
            ("1", "Deux\nLignes", "02", SOUTH_REGION, None, 2, 3, None, 70),
            ("04", "L'Étang\\", "02", SOUTH_REGION, 1, 2, 3, 5, None),
            ("05", "#5", "03", MIXED_REGION, 1, 2, 3, 5, 10),
            ("06", "Désert", "04", "Sans Charge", 1, 2, 3, 0, 0),
        ],
        "region_census": [
            ("R1", NORTH_REGION, 3, None, 9, 400, 300),
            ("R9", NORTH_REGION, 3, 6, 9, 400, 200),
            ("04", "Sans Charge", 1, 2, 3, 0, 0),
        ],
        "covered_departments": [
            (code,) for code in ("01", "01", "2A", "1", "04", "05", "06", "77")
        ],
        "metro_stations": [
            (CITY, NORTH_REGION, "002"),
            (TWIN, NORTH_REGION, "002"),
            (MUTE, "Nulle Part", "001"),
            (MIXED_REGION, SOUTH_REGION, "004"),
            ("Métropole Sans Charge", NORTH_REGION, "001"),
        ],
        "saved_models": _make_saved_models(rng),
        "school_holidays": [
            (d, d.year == 2019, d.day % 2 == 0, None if d.day == 30 else False)
            for d in calendar_dates
        ],
        "forecast_horizon": [(ts,) for ts in HORIZON + HORIZON[-2:]],
        "forecast_template": [
            (10, "2022-01-04 03:00:00+01:00", 'à revoir, voir "annexe"'),
            (-2, "2022-01-04T02:00:00Z", 'deux\r\nlignes\n"et plus\n'),
            (3, "2022-01-01 00:00:00+01:00", ""),
            (4, "2022-06-01 00:00:00", " hors horizon "),
            (5, "2022-02-30 00:00:00", None),
            (2**40, None, "NA"),
        ],
        "orders": [
            (
                rng.choice([1, 2, 3, 4, None]),
                rng.choice([0.125, -40.005, 17.5, 3.33, NAN, math.inf, None]),
                order_date,
            )
            for order_date in order_dates
        ],
        "customer": [(1, 0), (2, 1), (3, None)],
        "nation": [(0, 0), (1, 1)],
        "region": [(0, "EAST"), (1, "FAR WEST"), (2, "NOWHERE")],
    }
