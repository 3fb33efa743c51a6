"""Shared helpers for conversation operators. A conversation is the `turn`, `role` and `text` rows of one `conv_id`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit


def normalize_turns(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Select and cast `conv_id`, `turn`, `role` and `text`, replacing a null role or text with an empty string.

    Each row of `conv_ids` adds a placeholder row with null text, so conversations without turns still form a group.
    """
    string_cols = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    normalized = turns.select(
        col("conv_id").cast("long"), col("turn").cast("long"), *string_cols
    )
    if conv_ids is None:
        return normalized
    return normalized.unionByName(
        conv_ids.select(col("conv_id").cast("long")), allowMissingColumns=True
    )
