"""Test conversation repair against a uniform-cost search over all edit sequences. All conversations are synthetic."""

import heapq
import random
import re
from itertools import pairwise

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm.repair import RepairSearch, repair_conversations
from tests.llm.corpus import (
    EDGE_CASE_TURNS,
    group_by_conversation,
    collect_by_id,
    make_conversations_df,
)

VALID_ROLE_PATTERN = regex.compile("(s?(ua)+)?")


def initials(turns):
    return "".join(role[:1] or "?" for role, _ in turns)


def find_cheapest_valid_repair(turns, faults):
    """Return the cost, audit string and turns of the lowest-cost valid repair, breaking ties by audit string."""
    queue = [(0, "", 0, [])]
    while True:
        cost, audit, pos, repaired_turns = heapq.heappop(queue)
        if pos == len(turns) and VALID_ROLE_PATTERN.fullmatch(initials(repaired_turns)):
            return cost, audit, repaired_turns
        if not VALID_ROLE_PATTERN.fullmatch(initials(repaired_turns), partial=True):
            continue
        edits = [("I", 5, [(role, "")]) for role in ("user", "assistant")]
        if pos < len(turns):
            edits.append(("D", 2, []))
            if faults[pos] not in "bd":
                truncation_penalty = 5 * (faults[pos] == "t")
                edits += [
                    ("R", 1 + truncation_penalty, [(role, turns[pos][1])])
                    for role in ("user", "assistant")
                ]
                edits.append(("K", truncation_penalty, [turns[pos]]))
        for edit, edit_cost, added_turns in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit,
                    pos + (edit != "I"),
                    repaired_turns + added_turns,
                ),
            )


def expected_repair_report(rows):
    """Return the expected `repair_conversations` output for one conversation's ordered (turn, role, text) rows."""
    turns = [row[1:] for row in rows]
    turn_numbers = {row[0] for row in rows} - {None}
    faults = ""
    for i, turn in enumerate(turns):
        stripped = re.sub(r"[\x20\x09-\x0D]", "", turn[1])
        faults += (
            "b"
            if not stripped
            else "d" if turn in turns[:i] else "-" if stripped[-1] in ".!?" else "t"
        )
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        left + right not in ("su", "ua", "au")
        for left, right in pairwise(initials(turns))
    )
    return (
        gaps,
        *map(faults.count, "bdt"),
        illegal_transitions,
        *find_cheapest_valid_repair(turns, faults),
    )


def assert_repaired(spark, rows):
    actual = {
        conv_id: row[1:]
        for conv_id, row in collect_by_id(
            repair_conversations(make_conversations_df(spark, rows)), 0
        ).items()
    }
    assert actual == {
        conv_id: expected_repair_report(conv_rows)
        for conv_id, conv_rows in group_by_conversation(rows).items()
    }


@settings(deadline=None, max_examples=400, derandomize=True)
@given(
    st.lists(st.tuples(st.sampled_from("sua?"), st.sampled_from("---bdt")), max_size=7)
)
def test_search_minimizes_cost_and_breaks_ties_by_audit(role_fault_pairs):
    roles, faults = ("".join(pair[i] for pair in role_fault_pairs) for i in range(2))
    assert (
        RepairSearch(roles, faults).cheapest()
        == find_cheapest_valid_repair([(role, "") for role in roles], faults)[:2]
    )


def test_search_visits_bounded_number_of_nodes_per_turn(monkeypatch):
    rng = random.Random(0)
    original_edits = RepairSearch.edits
    visits = []
    monkeypatch.setattr(
        RepairSearch,
        "edits",
        lambda *node: visits.append(node) or original_edits(*node),
    )
    RepairSearch(
        *("".join(rng.choices(alphabet, k=5000)) for alphabet in ("suuaa", "-----bdt"))
    ).cheapest()
    assert len(visits) < 30 * 5000


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi?"),
        ("user", "Hi?"),
        ("user", "Hello."),
        ("user", "And th"),
    ]
    turns_df = make_conversations_df(
        spark, [(1, 2 * turn, *row) for turn, row in enumerate(messages)]
    )
    actual = collect_by_id(
        repair_conversations(
            turns_df, spark.createDataFrame([(1,), (2,), (2,)], "conv_id int")
        ),
        "conv_id",
    )
    assert actual[1] == (
        1,
        4,
        0,
        1,
        1,
        3,
        5,
        "KKDRD",
        [*messages[:2], ("assistant", "Hello.")],
    )
    assert actual[2] == (2, 0, 0, 0, 0, 0, 0, "", [])


def test_random_conversations(spark):
    rng = random.Random(2)
    roles = ["user", "assistant", "system", "agent", "User"]
    texts = ["Yes.", "No! ", "Why?\n", "Well", " ", "…", "Ah."]
    rows = [
        (n, rng.randrange(9), rng.choice(roles), rng.choice(texts))
        for n in range(200)
        for _ in range(n % 7)
    ]
    assert_repaired(spark, rows)


def test_conversation_with_thousands_of_turns(spark):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"Turn {turn}.")
        for turn in range(30_000)
        if turn % 100 != 50
    ]
    (report,) = repair_conversations(make_conversations_df(spark, rows)).collect()
    assert (report.gaps, report.illegal, report.cost) == (
        300,
        300,
        600,
    ) and VALID_ROLE_PATTERN.fullmatch(initials(report.turns))


def test_edge_case_rows(spark):
    assert_repaired(spark, EDGE_CASE_TURNS)


def test_empty_table(spark):
    assert repair_conversations(make_conversations_df(spark, [])).collect() == []
