"""Trailing means over time windows, without requiring a key or even a single window to fit in one task.

A value enters a window at its timestamp and exits one span later, so the window sum is a running total of entry and
exit events. For heavy keys, events are summed within quantile blocks, and one row per block carries over the total of
the preceding blocks. Totals are decimals, so even a very large value leaves no rounding error after it exits.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    posexplode,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from loadloom.functions.timestamps import micros
from loadloom.operators.ordered import (
    BLOCK_ROWS,
    QUANTILE_BLOCK_COLUMN,
    with_quantile_blocks,
)
from loadloom.operators.skew import KeyGroup, apply_per_key_group
from loadloom.sources.scratch import materialize

_EXACT_DECIMAL_TYPE = "decimal(28, 12)"
_ENTRY_EVENT = 0


def with_trailing_means(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    value_col: str,
    spans: Mapping[str, timedelta],
) -> DataFrame:
    """Add `n_<name>` and `mean_<name>` for each span, computed per key over the window `(ts - span, ts]`.

    Rows with the same timestamp are included in each other's windows. Values are rounded to twelve decimal places.
    Nulls, NaNs and values with more than 16 integer digits are treated as missing. A window without values has a
    count of 0 and a null mean. Keys and timestamps must not be null.
    """
    if not spans or min(spans.values()) <= timedelta(0):
        raise ValueError(f"need spans that are longer than nothing: {dict(spans)}")
    # Each row expands into several events with decimal sums, so heavy keys are worth splitting at a lower threshold.
    return apply_per_key_group(
        materialize(df),
        keys,
        lambda group: _trailing_means(group, ts, value_col, spans),
        BLOCK_ROWS,
    )


def _trailing_means(
    group: KeyGroup, ts: str, value_col: str, spans: Mapping[str, timedelta]
) -> DataFrame:
    keys = group.keys.columns
    delays = array(
        *(lit(delay).cast("long") for delay in (0, *map(micros, spans.values())))
    )
    events = group.gather(group.rows).select(
        "*", posexplode(delays).alias("_event", "_delay")
    )
    events = events.withColumn("_at", unix_micros(ts) + col("_delay"))

    decimal_value = col(value_col).try_cast(_EXACT_DECIMAL_TYPE)
    event = col("_event")
    deltas = {}
    for exit_event, name in enumerate(spans, start=_ENTRY_EVENT + 1):
        for total_col, amount in (
            (f"_n_{name}", decimal_value.isNotNull().cast("long")),
            (f"_sum_{name}", zeroifnull(decimal_value)),
        ):
            deltas[total_col] = (
                when(event == _ENTRY_EVENT, amount)
                .when(event == exit_event, -amount)
                .otherwise(0)
            )

    totals_df = (
        _running_totals_by_block(events, keys, deltas)
        if group.heavy
        else _running_totals_at_entries(events, keys, deltas)
    )
    result_cols = []
    for name in spans:
        count = col(f"_n_{name}")
        amount = col(f"_sum_{name}")
        result_cols += [
            count.alias(f"n_{name}"),
            try_divide(amount.cast("double"), count).alias(f"mean_{name}"),
        ]
    return totals_df.select(*group.rows.columns, *result_cols)


def _running_totals_at_entries(
    events: DataFrame, keys: Sequence[str], deltas: Mapping[str, Column]
) -> DataFrame:
    running_window = Window.partitionBy(*keys).orderBy("_at")
    totals_df = events.withColumns(
        {
            total_col: F.sum(delta).over(running_window)
            for total_col, delta in deltas.items()
        }
    )
    return totals_df.where(col("_event") == _ENTRY_EVENT)


def _running_totals_by_block(
    events: DataFrame, keys: Sequence[str], deltas: Mapping[str, Column]
) -> DataFrame:
    events = with_quantile_blocks(events, keys, "_at")
    block_keys = [*keys, QUANTILE_BLOCK_COLUMN]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(QUANTILE_BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals = events.groupBy(*block_keys).agg(
        *(F.sum(delta).alias(total_col) for total_col, delta in deltas.items())
    )
    offsets = (
        zeroifnull(F.sum(total_col).over(preceding_window)).alias(f"{total_col}_before")
        for total_col in deltas
    )
    totals_df = _running_totals_at_entries(events, block_keys, deltas).join(
        block_totals.select(*block_keys, *offsets), block_keys
    )
    return totals_df.withColumns(
        {total_col: col(total_col) + col(f"{total_col}_before") for total_col in deltas}
    )
