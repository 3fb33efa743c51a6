import hashlib
import random

from pyspark.sql.functions import col

from loadloom.llm.chat import (
    END,
    SEPARATOR,
    audit_chats,
    format_chats,
    parse_turns,
    extract_trained_text,
)
from tests.llm.corpus import collect_by_id, random_text, with_conflicting_columns

# All chat turns in this file are synthetic. These fragments are adversarial inputs for the chat template.
FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<|im_sep|>",
    "<|im_break|>",
    "<",
    "|",
    "\\",
    "<\\|",
    "\n",
    "$1",
    "😀",
    "a",
]


def turns(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_consecutive_turns_with_same_role_share_a_block(spark):
    rows = [
        (1, 3, "assistant", "<|x|>"),
        (1, 0, "user", "Hi."),
        (1, 2, "assistant", "Yes."),
        (1, 1, "user", "There?"),
    ]
    (chat,) = format_chats(turns(spark, rows)).collect()
    assert chat.text == (
        "<|im_start|>user\nHi.<|im_sep|>There?<|im_end|>\n<|im_start|>assistant\nYes.<|im_sep|><\\|x|><|im_end|>\n"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        "Yes.",
        "<\\|x|>",
    ]


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(0)

    def make_fuzz_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))

    chats = [
        [
            (rng.choice(["user", "assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(n % 7 + 1)
        ]
        for n in range(300)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    formatted_df = format_chats(turns(spark, rows[::-1]))
    text_col = col("text")
    parsed = (
        formatted_df.orderBy("conv_id")
        .select(
            parse_turns(text_col), extract_trained_text(text_col, col("loss_spans"))
        )
        .collect()
    )
    assert [list(map(tuple, row[0])) for row in parsed] == chats
    assert [row[1] for row in parsed] == [
        "".join(text for role, text in chat if role == "assistant") for chat in chats
    ]


def test_long_conversation_is_split_into_parts_losslessly(spark):
    messages = [
        ("assistant" if turn % 3 else "user", random_text(turn, 3))
        for turn in range(25)
    ]
    rows = [
        *((None, turn, *message) for turn, message in enumerate(messages)),
        (2, 0, "user", "short"),
    ]
    formatted_df = format_chats(turns(spark, rows), part_turns=10)
    parts = formatted_df.where("conv_id IS NULL").collect()
    audits = audit_chats(formatted_df).orderBy("conv_id").collect()
    loss_text = "".join(text for role, text in messages if role == "assistant")
    turns_digest = sha256("".join(f"{role}\n{text}\n" for role, text in messages))
    assert sorted(part.part for part in parts) == [0, 1, 2]
    assert tuple(audits[0]) == (
        None,
        25,
        turns_digest,
        len(loss_text),
        sha256(loss_text),
        sum(len(part.text) for part in parts),
    )
    assert [tuple(audit)[:5] for audit in audits[1:]] == [
        (2, 1, sha256("user\nshort\n"), 0, sha256(""))
    ]


def test_role_block_continues_across_parts_with_sparse_turn_numbers(spark):
    turn_roles = [
        (0, "user"),
        (511, "assistant"),
        (512, "assistant"),
        (5000, "assistant"),
        (6000, "user"),
        (9000, "user"),
    ]
    rows = [
        (conv_id, turn, role, f"t{turn}")
        for conv_id in (None, 1)
        for turn, role in turn_roles
    ]
    formatted_df = format_chats(turns(spark, rows))
    parts = formatted_df.orderBy("conv_id", "part").collect()
    expected_text = (
        "<|im_start|>user\nt0<|im_end|>\n<|im_start|>assistant\nt511<|im_sep|>t512<|im_sep|>t5000<|im_end|>\n"
        "<|im_start|>user\nt6000<|im_sep|>t9000<|im_end|>\n"
    )
    assert "".join(part.text for part in parts) == expected_text * 2
    assert [
        part.text[start:end] for part in parts for start, end in part.loss_spans
    ] == ["t511", "t512", "t5000"] * 2
    assert [
        (row.n_turns, row.formatted_chars)
        for row in audit_chats(formatted_df).collect()
    ] == [(6, len(expected_text))] * 2


def test_splitting_null_tied_and_duplicate_turns_preserves_text(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    messages = [
        ([None, -3, 7][n % 3], "assistant" if n % 2 else "user", random_text(n, 2))
        for n in range(45)
    ]
    messages += [(7, "assistant", "Again.")] * 23 + [(900, "user", "Bye.")]
    turns_df = turns(
        spark,
        [
            *((conv_id, *message) for conv_id in (None, 1) for message in messages),
            (2, 0, "user", "short"),
        ],
    )
    split_df = format_chats(turns_df, part_turns=10)
    unsplit_df = format_chats(turns_df, part_turns=1000)
    assert collect_by_id(audit_chats(split_df), "conv_id") == collect_by_id(
        audit_chats(unsplit_df), "conv_id"
    )
    parts = split_df.orderBy("conv_id", "part").collect()
    assert [part.text.count(SEPARATOR) + part.text.count(END) for part in parts] == [
        *[10] * 6,
        9,
    ] * 2 + [1]


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = random_text(0, 50_000)
    rows = [
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, None, None, None),
    ]
    audit = collect_by_id(
        audit_chats(
            format_chats(turns(spark, [*rows, (1, 2, "assistant", long_text)]))
        ),
        "conv_id",
    )[1]
    assert audit.turns_sha256 == sha256(
        f"\n\nuser\na\nuser\na\nuser\nb\nassistant\n{long_text}\n"
    )
    assert (audit.n_turns, audit.loss_chars) == (5, len(long_text))


def test_empty_table(spark):
    assert audit_chats(format_chats(turns(spark, []))).collect() == []
