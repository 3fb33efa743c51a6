"""Linear gap filling by row position.

Only the readings are sorted and shuffled. Each becomes a line segment that is expanded to the rows it
covers, so the dense grid exists only inside the stage that consumes it. A track that is too long for one
task is cut into blocks, and each block gets a copy of the nearest values that lie beyond its ends.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from loadloom.operators.ordered import find_nearest_in_other_blocks, with_nearest_known
from loadloom.operators.relational import join_copartitioned
from loadloom.operators.skew import apply_per_key_group, task_row_limit
from loadloom.operators.timeline import (
    join_timeline_columns,
    repartition_with_encoded_time,
    add_time_positions,
)
from loadloom.sources.scratch import materialize


def _build_boundary_rows(
    tracks: DataFrame, labels: Sequence[str], block_rows: int
) -> DataFrame:
    """An empty row just before and just after each block, so that one without readings is covered too."""
    every_block = f"explode(sequence(0, (length - 1) div {block_rows})) AS _block"
    ends = f"explode(array(_block * {block_rows}, least((_block + 1) * {block_rows}, length) + 1)) AS pos"
    return tracks.selectExpr(*labels, "length", every_block).selectExpr("*", ends)


def _find_boundary_values(
    rows: DataFrame, labels: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """For each block and column, the nearest value on either side of the block, as an extra row of it."""
    copies = []
    for name in columns:
        for side in ("before", "after"):
            values = (
                f"double({f'{name}_{side}' if other == name else 'NULL'}) AS {other}"
                for other in columns
            )
            copies.append(f"struct({name}_{side}_at AS pos, {', '.join(values)})")
    beyond = find_nearest_in_other_blocks(rows, labels, "pos", columns)
    return beyond.selectExpr(
        *labels, "_block", f"inline(array({', '.join(copies)}))"
    ).where("pos IS NOT NULL")


def _interpolate_between_rows(
    neighbours: DataFrame,
    labels: Sequence[str],
    columns: Sequence[str],
    block_rows: int,
) -> DataFrame:
    """Turn each row into the positions of its block up to the next row, with their values on the line."""
    lines, values = [], []
    for name in columns:
        # Distances are taken as doubles, which spares an overflow check on every value of the grid.
        start = f"coalesce({name}, {name}_before)"
        start_at = f"double(if({name} IS NULL, {name}_before_at, pos))"
        slope = f"({name}_after - {start}) / ({name}_after_at - {start_at})"
        lines += [
            f"coalesce({start}, {name}_after) AS {name}",
            f"{start_at} AS {name}_at",
            f"{slope} AS {name}_slope",
        ]
        on_line = f"{name} + coalesce({name}_slope * (pos - {name}_at), 0)"
        values.append(
            f"if(_limit IS NULL OR pos - {name}_at <= _limit, {on_line}, NULL) AS {name}"
        )
    first = f"greatest(pos, _block * {block_rows} + 1) AS _first"
    last = f"least(nvl(pos_after, 0) - 1, (_block + 1) * {block_rows}) AS _last"
    return (
        neighbours.selectExpr(*labels, "_limit", "pos AS _origin", first, last, *lines)
        .where("_first <= _last")
        .selectExpr("*", "explode(sequence(_first, _last)) AS pos")
        .selectExpr(*labels, "pos", "pos = _origin AS observed", *values)
    )


def interpolate_tracks(
    readings: DataFrame,
    tracks: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    limit: Column | int | None = None,
    carry: Sequence[str] = (),
    shuffle_by: Sequence[str] | None = None,
    block_rows: int | None = None,
    longest: int | None = None,
) -> DataFrame:
    """Expand sparse readings to one row per track and position, with gaps filled on straight lines.

    Without a limit every gap is filled and the outermost values are repeated to both ends:
    `_ 10 _ _ _ 18 _ _ _` becomes `10 10 12 14 16 18 18 18 18`. With one, only that many rows after each
    value are filled and none before the first: a limit of 2 gives `_ 10 12 14 _ 18 18 18 _`.

    Args:
        readings: At most one row per key and `pos`, a position from 1 to the track's length. They carry
            that `length`, or an upper bound on it, so that those of long tracks can be read on their own.
            A reading before position 1 is not put out, but anchors the line that leads from it.
        tracks: Every key at least once, with its `length`. It is read several times.
        limit: A number, or an expression over keys and carried columns that is null for no limit.
        carry: Columns of both frames that are constant along a track and wanted in the result.
        shuffle_by: A subset of the keys; tracks that agree on it are filled by the same task.
        block_rows: The most positions of one track that a task fills; by default from the size of the data.
        longest: The greatest `length`, if the caller knows it along with `block_rows`, which spares a job.

    Returns:
        Keys, carried columns, `pos`, `observed` (whether there was a reading) and the filled columns.
    """
    if block_rows is None or longest is None:
        total, longest = tracks.agg(F.sum("length"), F.max("length")).fillna(0).first()
        block_rows = block_rows or task_row_limit(tracks.sparkSession, total)
    labels = [*keys, *carry]
    too_long = col("length") > block_rows
    known = readings.selectExpr(
        *labels,
        "length",
        f"greatest(pos - 1, 0) div {block_rows} AS _block",
        "pos",
        *columns,
    )
    rows = known.unionByName(
        _build_boundary_rows(tracks, labels, block_rows), allowMissingColumns=True
    )
    block = []
    if longest > block_rows:
        outer = _find_boundary_values(rows.where(too_long), labels, columns)
        rows = rows.unionByName(outer, allowMissingColumns=True)
        block = ["_block"]
    gathered = rows.repartition(*(shuffle_by or keys), *block)
    neighbours = with_nearest_known(
        gathered, [*keys, *block], "pos", None, ["pos", *columns]
    )
    return _interpolate_between_rows(
        neighbours.withColumn("_limit", lit(limit).cast("double")),
        labels,
        columns,
        block_rows,
    )


def align_and_interpolate(
    readings: DataFrame,
    tracks: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    ts: str,
    columns: Sequence[str],
    limit: Column | int | None,
    gather: Callable[[DataFrame], DataFrame],
    longest: int,
) -> DataFrame:
    """Place readings at their exact instants of each key's timeline and do what `fill_tracks` does, in one shuffle.

    Args:
        readings: At most one row per track and instant. Those off the timeline are discarded.
        tracks: Every track with its `length`. All its other columns, which include the keys, label the track.
        gather: Shuffles a frame by the keys. All tracks of a key must be small enough for one task.
        longest: No less than the greatest `length`.
    """
    labels = tracks.drop("length").columns
    fences = _build_boundary_rows(tracks, labels, longest).select(
        *labels, col("pos").alias("_fence")
    )
    rows = readings.select(*labels, ts, *columns).unionByName(
        fences, allowMissingColumns=True
    )
    placed = (
        join_copartitioned(
            repartition_with_encoded_time(rows, ts, gather),
            gather(timeline.select(*keys, ts, "pos")),
            keys,
            ts,
        )
        .withColumns({"pos": coalesce("pos", "_fence"), "_track": xxhash64(*labels)})
        .where("pos IS NOT NULL")
    )
    neighbours = with_nearest_known(
        placed, ["_track", *labels], "pos", None, ["pos", *columns]
    )
    limited = neighbours.withColumns(
        {"_block": lit(0), "_limit": lit(limit).cast("double")}
    )
    return _interpolate_between_rows(limited, labels, columns, longest)


def interpolate(
    frame: DataFrame,
    keys: Sequence[str],
    ts: str,
    columns: Sequence[str],
    limit: int | None = None,
) -> DataFrame:
    """Fill the nulls of a frame with one row per key and instant, by the rules of `fill_tracks`."""
    rows = materialize(
        apply_per_key_group(
            frame,
            keys,
            lambda group: add_time_positions(group.rows, keys, ts, group.heavy),
        )
    )
    filled = interpolate_tracks(
        rows.dropna("all", subset=columns),
        rows.where(col("pos") == 1),
        keys,
        columns,
        limit,
    )
    return join_timeline_columns(filled, rows.drop(*columns), keys).select(
        *frame.columns
    )
