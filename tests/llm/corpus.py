"""Small test corpora. All text is synthetic."""

import random
import re
import string

from pyspark.sql.functions import length, lit

SYLLABLES = "ba ko ri mu ten sha vel or ip zu na é".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score label train digest locator content count size row host path rule part rest _metadata".split()
CONFLICTING_COLUMNS += (
    "version removed pieces position chars rows fault initial repair".split()
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed, n_words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def with_conflicting_columns(df):
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark, rows):
    """Build a documents DataFrame from (doc_id, text) pairs or plain texts, plus columns with conflicting names."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    metadata_cols = {
        "lang": lit(None).cast("string"),
        "source": lit("web"),
        "n_chars": length("text").cast("long"),
    }
    return with_conflicting_columns(df.withColumns(metadata_cols))


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


EDGE_CASE_ROWS = [
    (1000, None),
    (1001, ""),
    (1002, " \t\r\n\v\f"),
    (1003, "É"),
    (1004, random_text("long", 30_000)),
    (1005, "x" * 20_000),
    (1006, random_text("twice")),
    (1006, random_text("twice")),
    (None, random_text("nameless")),
]


def make_conversations_df(spark, rows):
    """Build a turns DataFrame from (conv_id, turn, role, text) rows, plus columns with conflicting names."""
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "conv_id long, turn long, role string, text string"
        ).coalesce(2)
    )


def group_by_conversation(rows):
    """Return each conversation's sorted (turn, role, text) rows, replacing a null role or text with an empty string."""
    grouped = {}
    for conv_id, turn, role, text in rows:
        grouped.setdefault(conv_id, []).append((turn, role or "", text or ""))
    for turns in grouped.values():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return grouped


EDGE_CASE_TURNS = [
    (1000, None, None, None),
    (1000, 7, "assistant", "Yes. \n"),
    (1001, 0, "", ""),
    (1002, 3, "user", "b!"),
    (1002, 3, "user", "a?"),
    (1002, 3, "user", "a?"),
    (1002, -2, "system", "😀 é"),
    (1003, 0, "us", "er"),
    (1004, 0, "use", "r"),
    (1005, 0, "user", random_text("long", 30_000)),
    (1005, 1, "tool", " \t\r\n\v\f"),
    (None, 0, "user", "Who am I?"),
]
