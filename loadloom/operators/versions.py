"""Deduplication of feeds in which a key can arrive many times and the record with the highest id is the latest."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    desc,
    expr,
    max_by,
    row_number,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, TimestampType

from loadloom.functions.timestamps import micros
from loadloom.operators.bloom import BloomFilter, estimate_num_words
from loadloom.operators.skew import KeyGroup, join_aggregate, apply_per_key_group
from loadloom.sources.scratch import materialize, materialize_with_metrics

_HOUR_MICROS = micros(timedelta(hours=1))


def get_latest_records(
    records: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return the entire record with the highest id for each key. Null ids rank lowest.

    Rows with the same id must be exact duplicates. Each task reduces a key to one row before the shuffle, so
    heavily duplicated keys do not cause skew.
    """
    value_fields = [field for field in records.schema if field.name not in keys]
    # Numeric columns allow a hash aggregate. Other types require a sort, where a top-1 window is faster.
    if all(isinstance(field.dataType, NumericType) for field in value_fields):
        latest_values = (
            max_by(field.name, id_col).alias(field.name) for field in value_fields
        )
        return records.groupBy(*keys).agg(*latest_values).select(*records.columns)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(desc(id_col)))
    return records.withColumn("_rank", rank).where(col("_rank") == 1).drop("_rank")


def get_latest_version_rows(
    df: DataFrame, keys: Sequence[str], version_col: str, base_version: int
) -> DataFrame:
    """Return all rows of each key's highest version.

    `base_version` holds most of the rows and supersedes none, so only later versions are aggregated.
    """
    max_versions = (
        df.where(col(version_col) > base_version)
        .groupBy(*keys)
        .agg(F.max(version_col).alias("_newest"))
    )
    return (
        join_aggregate(df, max_versions, keys)
        .where(f"nvl({version_col} = _newest, true)")
        .drop("_newest")
    )


def _bit_position_sum_sql(bitmap_col: str) -> str:
    """Return a SQL expression that sums the positions (0 to 63) of the set bits in a 64-bit bitmap."""
    masks = (
        sum(1 << position for position in range(64) if position >> digit & 1) - 2**64
        for digit in range(6)
    )
    return " + ".join(
        f"{2**digit} * bit_count({bitmap_col} & {mask}L)"
        for digit, mask in enumerate(masks)
    )


def _find_candidate_duplicate_timestamps(
    records: DataFrame, ts: str, entity_cols: Sequence[str]
) -> DataFrame:
    """Return every duplicated timestamp per entity, with some false positives where duplicates are dense.

    Each bitmap covers 64 timestamps spaced an hour apart, so tasks shuffle bitmaps instead of rows. A bit that was set
    an even number of times marks a duplicate. One further pair of duplicates can be located from the sum of the bit
    positions. If rows are still unaccounted for, all timestamps in the bitmap are returned.
    """
    bit_index = expr(f"int(pmod(unix_micros({ts}) div {_HOUR_MICROS}, 64))")
    start_us = unix_micros(ts) - col("_bit").cast("long") * _HOUR_MICROS
    bitmaps = (
        records.withColumn("_bit", bit_index)
        .groupBy(start_us.alias("_start"), *entity_cols)
        .agg(
            expr("count(*) AS _rows"),
            expr("sum(nvl(_bit, 0)) AS _places"),
            expr("bit_or(shiftleft(1L, nvl(_bit, 0))) AS _seen"),
            expr("bit_xor(shiftleft(1L, nvl(_bit, 0))) AS _odd"),
        )
        .where("_rows > bit_count(_seen)")
        .withColumn("_even", expr("_seen ^ _odd"))
    )
    extra_pair_mask = f"shiftleft(1L, int((_places - ({_bit_position_sum_sql('_seen')} + {_bit_position_sum_sql('_even')})) div 2))"
    remaining_count = "_rows - bit_count(_seen) - bit_count(_even)"
    candidate_mask = f"CASE {remaining_count} WHEN 0 THEN _even WHEN 2 THEN _even | {extra_pair_mask} ELSE _seen END AS _crowded"
    bits_df = bitmaps.selectExpr("*", candidate_mask).selectExpr(
        "*", "explode(sequence(0L, 63L)) AS _bit"
    )
    timestamp_expr = f"timestamp_micros(_start + _bit * {_HOUR_MICROS}) AS {ts}"
    return bits_df.where("getbit(_crowded, int(_bit)) = 1").selectExpr(
        timestamp_expr, *entity_cols
    )


def _is_candidate_duplicate(records: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching all records with a duplicate key, plus a few false positives.

    No value columns are shuffled. The last key column identifies an entity, such as a station. Each entity's keys are
    shuffled together, which improves compression.
    """

    def find_duplicates(group: KeyGroup) -> DataFrame:
        return group.gather(group.rows).groupBy(*keys).count().where("count > 1")

    if records.schema[keys[0]].dataType == TimestampType():
        candidate_keys = _find_candidate_duplicate_timestamps(
            records, keys[0], keys[1:]
        )
    else:
        candidate_keys = apply_per_key_group(
            records.select(*keys), keys[-1:], find_duplicates
        )
    hash_expr = f"xxhash64({', '.join(keys)})"
    key_hashes, [n_keys] = materialize_with_metrics(
        candidate_keys.selectExpr(f"{hash_expr} AS _key"), count("*")
    )
    return BloomFilter(
        key_hashes, "_key", estimate_num_words(n_keys or 0)
    ).might_contain(hash_expr)


def _split_candidate_duplicates(
    records: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split records into those whose key is known to be unique and the candidate duplicates."""
    is_candidate = _is_candidate_duplicate(records, keys)
    return records.where(~is_candidate), records.where(is_candidate)


def get_latest_wide_records(
    records: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Deduplicate wide, stored records like `get_latest_records`, shuffling only the candidate duplicates.

    The input is scanned several times. The deduplicated candidates are materialized, so the result can be read
    repeatedly without a shuffle.
    """
    unique_df, candidates = _split_candidate_duplicates(records, keys)
    return unique_df.unionByName(
        materialize(get_latest_records(candidates, keys, id_col))
    )


def _find_duplicate_keys(
    records: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return the duplicate keys with their highest id as `_winner`. They are rare, and no value columns are read."""
    key_counts = records.groupBy(*keys).agg(
        count("*").alias("_rows"), F.max(id_col).alias("_winner")
    )
    return materialize(key_counts.where(col("_rows") > 1))


def _get_duplicate_key_versions(
    records: DataFrame, duplicate_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct records of the duplicate keys, with their `count` and the key's `_winner` id."""
    return (
        records.join(duplicate_keys, list(keys))
        .groupBy(*records.columns, "_winner")
        .count()
    )


def split_latest_records(
    records: DataFrame, keys: Sequence[str], id_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the latest record per key and the discarded records, sharing one aggregation of the keys.

    Discarded records have a `reason` and a row count, `n_rows`. The reason is "superseded" if a higher id exists, or
    "repeated" for extra copies of the latest record. Only candidate duplicates are grouped by all columns.
    """
    unique_df, candidates = _split_candidate_duplicates(records, keys)
    versions = candidates.groupBy(*records.columns).count()
    versions = materialize(
        versions.withColumn("_winner", F.max(id_col).over(Window.partitionBy(*keys)))
    )
    is_latest = col(id_col).eqNullSafe(col("_winner"))
    latest_df = (
        versions.where(is_latest).select(*records.columns).unionByName(unique_df)
    )
    reason = when(is_latest, "repeated").otherwise("superseded").alias("reason")
    n_rows = (col("count") - is_latest.cast("int")).alias("n_rows")
    return latest_df, versions.select(*records.columns, reason, n_rows).where(
        "n_rows > 0"
    )


def get_records_to_upsert(
    records: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the latest incoming record per key if the key is new or the record supersedes the latest stored row.

    `replaces` holds the non-key columns of that stored row, and is null for a new key. Both DataFrames are shuffled
    once, by the key or by the subset of key columns in `partition_by`. Rows that share those values stay adjacent.
    """
    partition_cols = partition_by or keys
    existing_df = stored_df.select(
        *keys,
        struct(*(name for name in stored_df.columns if name not in keys)).alias("_old"),
    )
    combined_df = records.unionByName(
        existing_df, allowMissingColumns=True
    ).repartition(*partition_cols)
    combined_df = combined_df.withColumns(
        {"_group": xxhash64(*partition_cols), "_is_old": col("_old").isNotNull()}
    )
    rank_window = Window.partitionBy("_group", *keys).orderBy("_is_old", desc(id_col))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Wrap the id in a struct so that max_by ranks a null id lowest instead of skipping the row.
    stored_sort_key = when(col("_is_old"), struct(col("_old")[id_col]))
    replaces = max_by("_old", stored_sort_key).over(full_window)
    stored_id = col("replaces")[id_col]
    return (
        combined_df.withColumns(
            {"_rank": row_number().over(rank_window), "replaces": replaces}
        )
        .where("_rank = 1 AND NOT _is_old")
        .where(stored_id.isNull() | (col(id_col) > stored_id))
        .select(*keys, *records.drop(*keys).columns, "replaces")
    )


def summarize_duplicate_keys(
    records: DataFrame, keys: Sequence[str], id_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return each duplicate key's row count, version count and highest id, and whether its values conflict."""
    versions = _get_duplicate_key_versions(
        records.select(*keys, id_col, *value_cols),
        _find_duplicate_keys(records, keys, id_col),
        keys,
    )
    conflict_flags = [
        ~F.min(name).eqNullSafe(F.max(name)) | count(name).between(1, count("*") - 1)
        for name in value_cols
    ]
    return (
        versions.groupBy(*keys)
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_versions"),
            F.max(id_col).alias("winning_id"),
            array_max(array(*conflict_flags)).alias("conflicting"),
        )
        .where(col("n_rows") > 1)
    )
