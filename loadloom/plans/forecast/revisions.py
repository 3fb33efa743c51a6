"""Diff two forecast files so that changes can be reviewed before the new one is submitted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, max_by, struct, when

from loadloom.functions.csv_text import as_number
from loadloom.plans.forecast.predict import predict_from_saved_models, publish_forecast
from loadloom.plans.forecast.seasonal import baseline_forecast
from loadloom.session import run_concurrently, apply_runtime_defaults
from loadloom.sources.forecast_csv import Template, sink_forecast_csv
from loadloom.sources.inputs import Inputs
from loadloom.sources.scratch import (
    materialize_all,
    resolve_output_folder,
    scratch_scope,
)
from loadloom.sources.table import Table

BASELINE_FILE = "baseline_forecast.csv.bz2"
# One watt. Floating-point summation order makes two runs on the same data differ, but by less than this.
CHANGE_TOLERANCE_MW = 1e-6


def _read_forecasts(
    spark: SparkSession, path: str, date_header: str, side: str
) -> tuple[DataFrame, DataFrame]:
    """Return a file's series, flagged with `in_<side>`, and its `<side>_mw` value per series and timestamp."""
    template = Template.read(spark, path, date_header)
    columns_df, dates_df = materialize_all(
        template.series_columns(), template.dates().dropna(subset="date_utc")
    )
    cells_df = template.sheet.cells.join(columns_df, ["place", "file"]).join(
        dates_df, ["line", "file"]
    )
    last_value = max_by(as_number(col("cell")), struct("file", "line", "place")).alias(
        f"{side}_mw"
    )
    series_df = columns_df.select("series", lit(True).alias(f"in_{side}")).distinct()
    return series_df, cells_df.groupBy("series", "date_utc").agg(last_value)


def compare_forecast_csvs(
    spark: SparkSession,
    old_path: str,
    new_path: str,
    folder: str,
    date_header: str = "date_text",
    tolerance_mw: float = CHANGE_TOLERANCE_MW,
) -> DataFrame:
    """Compare the `pred_<series>` columns of two wide CSVs, and write `revised_cells` and `forecast_revisions`.

    Cells are joined on series and timestamp, so column order, line order and time zone do not matter. If a file has
    a duplicate timestamp or column, the last occurrence is used. Lines without a valid date are dropped.

    Returns:
        One row per series. `in_old` and `in_new` flag which files contain its column. `n_compared` counts timestamps
        with a forecast in both files, of which `n_changed` differ by more than `tolerance_mw`. `n_added` and
        `n_withdrawn` count those with a forecast in only the new or only the old file. `mean_shift_mw` is the mean of
        new minus old, and `max_shift_mw` is the largest absolute difference.
    """
    old_mw, new_mw = col("old_mw"), col("new_mw")
    diff_mw = new_mw - old_mw
    change_type = (
        when(F.abs(diff_mw) > tolerance_mw, "changed")
        .when(old_mw.isNull() & new_mw.isNotNull(), "added")
        .when(old_mw.isNotNull() & new_mw.isNull(), "withdrawn")
    )
    with scratch_scope(apply_runtime_defaults(spark)):
        (old_series_df, old_cells_df), (new_series_df, new_cells_df) = run_concurrently(
            spark,
            lambda: _read_forecasts(spark, old_path, date_header, "old"),
            lambda: _read_forecasts(spark, new_path, date_header, "new"),
        )
        series_df, cells_df = materialize_all(
            old_series_df.join(new_series_df, "series", "full").fillna(False),
            old_cells_df.join(new_cells_df, ["series", "date_utc"], "full").withColumn(
                "revision", change_type
            ),
        )
        count_aggs = {"n_compared": count(diff_mw)}
        count_aggs |= {
            f"n_{kind}": count_if(col("revision") == kind)
            for kind in ("changed", "added", "withdrawn")
        }
        summary_aggs = count_aggs | {
            "mean_shift_mw": avg(diff_mw),
            "max_shift_mw": F.max(F.abs(diff_mw)),
        }
        summary_df = cells_df.groupBy("series").agg(
            *(agg.alias(name) for name, agg in summary_aggs.items())
        )
        summary_df = series_df.join(summary_df, "series", "left").fillna(
            0, list(count_aggs)
        )
        stored_df, _ = run_concurrently(
            spark,
            lambda: Table(spark, f"{folder}/forecast_revisions").overwrite(summary_df),
            lambda: Table(spark, f"{folder}/revised_cells").overwrite(
                cells_df.dropna(subset="revision")
            ),
        )
    return stored_df


def compare_forecast_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the baseline and saved-model forecast files, and report the differences per series.

    The baseline file serves as the fallback and is stored compressed as `baseline_forecast.csv.bz2`. A cell is
    withdrawn if it has a value in that file but is empty in `forecast.csv`.
    """
    folder = resolve_output_folder(spark, output_dir)
    template = Template.of_inputs(Inputs(spark, data_dir))
    baseline_path = f"{folder}/{BASELINE_FILE}"
    published_path, _ = run_concurrently(
        spark,
        lambda: publish_forecast(
            template, predict_from_saved_models(spark, data_dir, folder), folder
        ),
        lambda: sink_forecast_csv(
            template, baseline_forecast(spark, data_dir, folder), baseline_path
        ),
    )
    return compare_forecast_csvs(
        spark, baseline_path, published_path, folder, template.date_title
    )
