"""Ingest census population data."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.sources.census_csv import read_census_csv
from loadloom.sources.inputs import get_table_schema
from loadloom.sources.scratch import materialize_all


def read_census_areas(
    spark: SparkSession, departments_csv: str, regions_csv: str
) -> DataFrame:
    """Read the department and region files into one table of areas, with codes as strings."""
    # Materialize all columns now so that an invalid header fails this job rather than a downstream one.
    departments_df, regions_df = materialize_all(
        read_census_csv(spark, departments_csv, get_table_schema("departments")),
        read_census_csv(spark, regions_csv, get_table_schema("region_census")),
    )
    common_cols = ("codreg", "nbarr", "nbcan", "nbcom", "pmun", "ptot")
    return departments_df.selectExpr(
        "'department' AS area_level",
        "coddep AS area_code",
        "dep AS area_name",
        *common_cols
    ).unionByName(
        regions_df.selectExpr(
            "'region' AS area_level",
            "codreg AS area_code",
            "reg AS area_name",
            *common_cols
        )
    )
