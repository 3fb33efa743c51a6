"""Shares within a group, weighted roll-ups and totals over a hierarchy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, try_divide, when

from loadloom.operators.skew import join_aggregate


def join_group_total(
    df: DataFrame, group_col: str, value_col: str, total: str
) -> DataFrame:
    """Add each group's sum of `value_col`. Unlike a window, this does not require a group to fit in one task."""
    return join_aggregate(
        df, df.groupBy(group_col).agg(F.sum(value_col).alias(total)), [group_col]
    )


def add_group_share(
    df: DataFrame, group_col: str, value_col: str, total: str, share: str
) -> DataFrame:
    """Add the group's total and each row's share of it, which is null where the total is 0."""
    return join_group_total(df, group_col, value_col, total).withColumn(
        share, try_divide(value_col, total)
    )


def weighted_rollup(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    weight_col: str,
    renormalize: bool = False,
) -> DataFrame:
    """Compute the weighted sum of each column per key.

    Rows with a null value or weight do not contribute. With `renormalize`, each sum is divided by the
    total contributing weight, giving a weighted mean.

    Returns:
        The keys, the aggregated columns, `<column>_weight` (total contributing weight), `n_members` (row
        count of the key) and `weight_sum` (total weight of all its rows).
    """
    agg_exprs = [count("*").alias("n_members"), F.sum(weight_col).alias("weight_sum")]
    for name in columns:
        weighted_sum = F.sum(col(name) * col(weight_col))
        contributing_weight = F.sum(when(col(name).isNotNull(), col(weight_col)))
        agg_exprs.append(
            (
                try_divide(weighted_sum, contributing_weight)
                if renormalize
                else weighted_sum
            ).alias(name)
        )
        agg_exprs.append(contributing_weight.alias(f"{name}_weight"))
    return df.groupBy(*keys).agg(*agg_exprs)


def hierarchy_total(
    df: DataFrame, key: str, ts: str, value_col: str, is_member: Column
) -> DataFrame:
    """Sum the members' values per timestamp. The input must have one row per key and timestamp.

    Returns:
        One row per timestamp with `n_members` (across the whole input), `n_reporting` (members with a value),
        their `partial` sum, and `total`. `total` is null unless all members report, since a plain sum would
        hide a missing member.
    """
    n_members = df.where(is_member).agg(count_distinct(key)).scalar()
    member_value = when(is_member, col(value_col))
    return (
        df.groupBy(ts)
        .agg(
            count(member_value).alias("n_reporting"),
            F.sum(member_value).alias("partial"),
        )
        .withColumn("n_members", n_members)
        .withColumn(
            "total", when(col("n_reporting") == col("n_members"), col("partial"))
        )
    )
