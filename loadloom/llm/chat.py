"""Render conversations as training text with a loss mask, and parse the rendered text back into turns.

    <|im_start|>user
    Hello.<|im_sep|>Anyone there?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>

Consecutive turns with the same role share a block, delimited by a separator so that they can be parsed back.
Only built-in Spark functions are used (no UDFs).
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    greatest,
    lag,
    lead,
    least,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from loadloom.llm.tables import broadcast_if_small, store
from loadloom.operators.ordered import with_running_total

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
# Placeholder for a newline inside a role, since a literal newline would terminate the header.
_ROLE_BREAK = "<|im_break|>"


def escape_markers(text: Column) -> Column:
    r"""Escape all markers by rewriting `<|` as `<\|`, `<\|` as `<\\|`, and so on. Other text is unchanged."""
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse `escape_markers`."""
    return regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _merge_consecutive_roles(turns: Column) -> Column:
    """Merge sorted turns into blocks, each with a `role` and the `texts` of its consecutive turns."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        is_same_role = last_block["role"] == turn["role"]
        prior_blocks = when(
            is_same_role, F.slice(blocks, 1, size(blocks) - 1)
        ).otherwise(blocks)
        texts = array_append(
            when(is_same_role, last_block["texts"]).otherwise(array()), turn["text"]
        )
        return array_append(
            prior_blocks, struct(turn["role"].alias("role"), texts.alias("texts"))
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _render_segments(block: Column, trained_roles: Sequence[str]) -> Column:
    """Render a block as an array of segments, each with its `text` and a `trained` flag for the loss mask."""

    def make_segment(text: Column, trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(trained).alias("trained"))

    def render_turn(text: Column, position: Column) -> Column:
        terminator = when(position < size(block["texts"]) - 1, SEPARATOR).otherwise(END)
        return array(
            make_segment(escape_markers(text), block["role"].isin(*trained_roles)),
            make_segment(terminator),
        )

    header = concat(
        lit(START),
        replace(escape_markers(block["role"]), lit("\n"), lit(_ROLE_BREAK)),
        lit("\n"),
    )
    return array_prepend(
        flatten(transform(block["texts"], render_turn)), make_segment(header)
    )


def _assign_parts_by_position(turns: DataFrame, part_turns: int) -> DataFrame:
    """Assign turns to parts by row position, using a range-partitioned running total of distinct rows' counts."""
    # Wrap the id in a struct so that the key is never null.
    turn_counts = turns.groupBy(struct("conv_id").alias("owner"), "turn").count()
    partitioned = store(
        turn_counts.repartitionByRange("owner", "turn").withColumn(
            "range", spark_partition_id()
        )
    )
    with_totals = with_running_total(
        partitioned, ["owner"], ["turn"], col("range"), col("count")
    )
    start = col("running") - col("count")
    end = col("running")
    part = col("part")
    spanned_parts = sequence(floor(start / part_turns), floor((end - 1) / part_turns))
    n_copies = (
        least(end, (part + 1) * part_turns) - greatest(start, part * part_turns)
    ).cast("int")
    assigned = with_totals.withColumn("part", explode(spanned_parts)).repartition(
        "owner", "part"
    )
    return store(
        assigned.select(
            "owner.conv_id",
            "part",
            explode(array_repeat("turn", n_copies)).alias("turn"),
        )
    )


def _split_into_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Pack each row into a `turn` struct and assign it to a conversation `part` of at most `part_turns` rows."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    part = floor(greatest("turn", lit(0)) / part_turns)
    rows = turns.select(
        "conv_id", part.alias("part"), struct("turn", role, text).alias("turn")
    )
    oversized = (
        rows.groupBy(col("conv_id").alias("crowded_id"), "part")
        .count()
        .where(col("count") > part_turns)
    )
    skewed_ids = broadcast_if_small(oversized.select("crowded_id").distinct())
    if skewed_ids.isEmpty():
        return rows
    is_skewed = col("conv_id").eqNullSafe(col("crowded_id"))
    reassigned = _assign_parts_by_position(
        rows.join(skewed_ids, is_skewed, "semi"), part_turns
    )
    return rows.join(skewed_ids, is_skewed, "anti").union(reassigned)


def _find_part_continuations(turns: DataFrame) -> DataFrame:
    """Find parts with a block that is `continued` from the previous part or `continues` into the next one."""
    multipart_ids = broadcast_if_small(
        turns.where("part > 0").select(col("conv_id").alias("long_id")).distinct()
    )
    multipart_turns = turns.join(
        multipart_ids, col("conv_id").eqNullSafe(col("long_id")), "semi"
    )
    turn = struct("turn.turn", "turn.role")
    part_window = Window.partitionBy("conv_id").orderBy("part")
    boundaries = multipart_turns.groupBy("conv_id", "part").agg(
        F.min(turn).alias("first"), F.max(turn).alias("last")
    )
    return boundaries.select(
        col("conv_id").alias("seam_id"),
        col("part").alias("seam_part"),
        (lag("last.role").over(part_window) == col("first.role")).alias("continued"),
        (lead("first.role").over(part_window) == col("last.role")).alias("continues"),
    ).where("continued OR continues")


def _stitch_part_boundaries(segments: Column) -> Column:
    """Replace the end marker and the next part's header with a separator wherever a block spans parts."""
    segments = when(col("continued"), F.slice(segments, 2, size(segments))).otherwise(
        segments
    )
    separator = struct(lit(SEPARATOR).alias("text"), lit(False).alias("trained"))
    unterminated = array_append(F.slice(segments, 1, size(segments) - 1), separator)
    return when(col("continues"), unterminated).otherwise(segments)


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        end = acc["at"] + length(segment["text"])
        extended = array_append(
            acc["spans"], struct(acc["at"].alias("start"), end.alias("end"))
        )
        return struct(
            end.alias("at"),
            when(segment["trained"], extended).otherwise(acc["spans"]).alias("spans"),
        )

    initial = struct(lit(0), array()).cast(
        "struct<at: int, spans: array<struct<start: int, end: int>>>"
    )
    return aggregate(segments, initial, accumulate_spans)["spans"]


def format_chats(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    part_turns: int = 512,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `part`, `text` and `loss_spans`.

    Loss spans give the `start` and `end` of each text from a trained role, as zero-based code point offsets.
    Conversations are processed in parts of `part_turns` turn numbers, with null and negative numbers treated as 0.
    If those or duplicate numbers would overflow a part, the conversation is split every `part_turns` rows instead.
    Most conversations only have part 0. Concatenate the parts of longer ones, since a block may span parts.

    A null text or role is treated as empty. Null turn numbers sort first, and ties are broken by role and text.
    Duplicate rows are all rendered, and rows with a null id form a single conversation. Other columns are ignored,
    regardless of their names.
    """
    part_rows = _split_into_parts(turns, part_turns)
    blocks = _merge_consecutive_roles(sort_array(collect_list("turn")))
    segments = flatten(
        transform(blocks, lambda block: _render_segments(block, trained_roles))
    )
    rendered = part_rows.groupBy("conv_id", "part").agg(segments.alias("pieces"))
    join_condition = col("conv_id").eqNullSafe(col("seam_id")) & (
        col("part") == col("seam_part")
    )
    rendered = rendered.join(
        broadcast_if_small(_find_part_continuations(part_rows)), join_condition, "left"
    ).withColumn("pieces", _stitch_part_boundaries(col("pieces")))
    return rendered.select(
        "conv_id",
        "part",
        array_join("pieces.text", "").alias("text"),
        _compute_loss_spans(col("pieces")).alias("loss_spans"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a complete rendered conversation into turns with their original `role` and `text`."""

    def parse_block(block: Column) -> Column:
        header = substring_index(block, "\n", 1)
        body = substring(
            block, length(header) + 2, length(block) - length(header) - 1 - len(END)
        )
        role = unescape(replace(header, lit(_ROLE_BREAK), lit("\n"))).alias("role")
        texts = split(body, re.escape(SEPARATOR))
        return transform(
            texts, lambda turn_text: struct(role, unescape(turn_text).alias("text"))
        )

    return flatten(
        transform(
            F.filter(split(text, re.escape(START)), lambda block: block != ""),
            parse_block,
        )
    )


def extract_trained_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated without a delimiter."""
    span_texts = transform(
        loss_spans,
        lambda span: substring(text, span["start"] + 1, span["end"] - span["start"]),
    )
    return array_join(transform(span_texts, unescape), "")


def audit_chats(formatted: DataFrame) -> DataFrame:
    """Parse the output of `format_chats` and fingerprint each conversation for validation against its source.

    `turns_sha256` hashes the role, a newline, the text and a newline for each of the `n_turns` turns. `loss_sha256`
    hashes the `loss_chars` code points covered by the loss mask. Hashing needs the full text, so unlike in
    `format_chats`, all parts of a long conversation are processed in a single task.
    """
    text = col("text")
    lines = transform(
        parse_turns(text),
        lambda turn: concat_ws("\n", turn["role"], turn["text"], lit("")),
    )
    parts = formatted.select(
        "conv_id",
        "part",
        "text",
        extract_trained_text(text, col("loss_spans")).alias("loss"),
        length(text).cast("long").alias("chars"),
    )
    multipart_ids = broadcast_if_small(
        formatted.where("part > 0").select(col("conv_id").alias("long_id")).distinct()
    )
    is_multipart = col("conv_id").eqNullSafe(col("long_id"))
    sorted_parts = sort_array(collect_list(struct("part", "text", "loss")))
    merged = (
        parts.join(multipart_ids, is_multipart, "semi")
        .groupBy("conv_id")
        .agg(
            array_join(sorted_parts["text"], ""),
            array_join(sorted_parts["loss"], ""),
            F.sum("chars"),
        )
    )
    chats = (
        parts.join(multipart_ids, is_multipart, "anti")
        .drop("part")
        .union(merged)
        .withColumn("lines", lines)
    )
    return chats.select(
        "conv_id",
        size("lines").cast("long").alias("n_turns"),
        sha2(array_join("lines", ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        col("chars").alias("formatted_chars"),
    )
