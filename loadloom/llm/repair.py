"""Minimum-cost repair of conversation structure using depth-first branch and bound.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. Roles are identified
by their first letter. The edits are keep (K), reassign the role (R), delete (D) and insert an empty turn (I); a repair's
audit string lists its edit codes in order. Spark detects the faults and applies the edits. The search only receives a
role code and a fault code per turn.
"""

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    isnotnull,
    lit,
    row_number,
    rtrim,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from loadloom.llm.conversations import normalize_turns
from loadloom.llm.tables import WHITE_SPACE

EDIT_COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
# Extra cost of retaining a truncated turn. Blank and duplicate turns must always be deleted.
TRUNCATION_COST = 5
FAULT_TYPES = ("blank", "duplicate", "truncated")
SENTENCE_TERMINATORS = ".!?"
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

# Each state is the code of the most recent role and determines the expected next role.
_START, _NO_FAULT = "", "-"
_NEXT_ROLE = {_START: "user", "s": "user", "u": "assistant", "a": "user"}
_ACCEPTING_STATES = (_START, "a")
_STEP_TYPE = pa.struct({"row": pa.int32(), "role": pa.string()})
_REPAIR_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "steps": pa.list_(_STEP_TYPE)}
)


class RepairSearch:
    """Branch-and-bound search for one conversation, given the role code and fault code of each turn.

    A search node consists of the number of turns consumed and the resulting state.
    """

    def __init__(self, roles: str, faults: str):
        self.roles, self.faults = roles, faults
        self.bounds = self._suffix_bounds()

    def edits(self, row: int, state: str) -> Iterator[tuple[str, int, int, str]]:
        """Yield `(edit, cost, next_row, next_state)` for each edit allowed at a node, in ASCII order."""
        expected_role = _NEXT_ROLE[state][0]
        has_turn = row < len(self.roles)
        if has_turn:
            yield "D", EDIT_COSTS["D"], row + 1, state
        yield "I", EDIT_COSTS["I"], row, expected_role
        if has_turn and self.faults[row] not in "bd":
            role = self.roles[row]
            penalty = TRUNCATION_COST * (self.faults[row] == "t")
            if role == expected_role or (role, state) == ("s", _START):
                yield "K", EDIT_COSTS["K"] + penalty, row + 1, role
            if role != expected_role:
                yield "R", EDIT_COSTS["R"] + penalty, row + 1, expected_role

    def bound(self, row: int, state: str) -> int:
        """Return a lower bound on the remaining cost. Keeping a system turn saves at most one deletion."""
        return self.bounds[row]["u" if state == "u" else "a"] - EDIT_COSTS["D"] * (
            state == _START
        )

    def cheapest(self) -> tuple[int, str]:
        """Return the minimum repair cost and its audit string, breaking ties by ASCII order.

        Branches are explored in that order, so a revisited node is pruned unless its cost is strictly lower.
        """
        incumbent = self._dive()
        min_cost_by_node = {}
        audit = []
        stack = [(0, _START, 0, 0, "")]
        while stack:
            row, state, cost, depth, edit = stack.pop()
            if cost + self.bound(row, state) > incumbent[
                0
            ] or cost >= min_cost_by_node.get((row, state), cost + 1):
                continue
            min_cost_by_node[row, state] = cost
            audit[depth:] = [edit]
            if self._is_done(row, state):
                incumbent = min(incumbent, (cost, "".join(audit)))
                continue
            branches = [
                (*node, cost + edit_cost, depth + 1, edit)
                for edit, edit_cost, *node in self.edits(row, state)
            ]
            stack += reversed(branches)
        return incumbent

    def steps(self, audit: str) -> list[dict]:
        """Replay an audit and return each output turn's source `row` (None if inserted) and new `role` (None if kept)."""
        row, state, steps = 0, _START, []
        for edit_code in audit:
            if edit_code != "D":
                role = None if edit_code == "K" else _NEXT_ROLE[state]
                steps.append({"row": None if edit_code == "I" else row, "role": role})
            row, state = next(
                node for edit, _, *node in self.edits(row, state) if edit == edit_code
            )
        return steps

    def _is_done(self, row: int, state: str) -> bool:
        return row == len(self.roles) and state in _ACCEPTING_STATES

    def _suffix_bounds(self) -> list[dict[str, int]]:
        """Compute suffix costs for a relaxed problem in which roles must alternate but either role may come last.

        The bound is within a few edits of the true cost, so the search stays near the optimal path at any length.
        """
        bounds = [{"u": 0, "a": 0}]
        for row in reversed(range(len(self.roles))):
            no_insert = {
                state: min(
                    cost + bounds[-1][next_state]
                    for edit, cost, _, next_state in self.edits(row, state)
                    if edit != "I"
                )
                for state in "ua"
            }
            bounds.append(
                {
                    state: min(cost, min(no_insert.values()) + EDIT_COSTS["I"])
                    for state, cost in no_insert.items()
                }
            )
        return bounds[::-1]

    def _dive(self) -> tuple[int, str]:
        """Find an initial incumbent by greedily choosing the edit with the lowest estimated total cost."""
        row, state, cost, audit = 0, _START, 0, []
        while not self._is_done(row, state):
            edit, edit_cost, row, state = min(
                self.edits(row, state), key=lambda move: move[1] + self.bound(*move[2:])
            )
            cost += edit_cost
            audit.append(edit)
        return cost, "".join(audit)


def _search_repairs(roles: pa.Array, faults: pa.Array) -> pa.Array:
    @cache
    def find_repair(*pattern: str) -> dict:
        search = RepairSearch(*pattern)
        cost, audit = search.cheapest()
        return {"cost": cost, "audit": audit, "steps": search.steps(audit)}

    return pa.array(
        map(find_repair, roles.to_pylist(), faults.to_pylist()), _REPAIR_TYPE
    )


def _flag_turn_faults(turns_df: DataFrame) -> DataFrame:
    """Add each turn's role code as `initial` and the code of its first matching fault as `fault`."""
    last_char = F.right(rtrim("text", lit(WHITE_SPACE)), lit(1))
    is_duplicate = (
        row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
        > 1
    )
    fault = (
        when(last_char == "", "b")
        .when(is_duplicate, "d")
        .when(~last_char.isin(*SENTENCE_TERMINATORS), "t")
        .otherwise(_NO_FAULT)
    )
    role_code = F.left("role", lit(1))
    return turns_df.withColumns(
        {
            "fault": fault,
            "initial": when(role_code.isin(*"sua"), role_code).otherwise("?"),
        }
    )


def _count_invalid_transitions(role_codes: Column) -> Column:
    transitions = zip_with(
        role_codes,
        F.slice(role_codes, 2, size(role_codes)),
        lambda left, right: concat(left, right),
    )
    return size(
        F.filter(transitions, lambda pair: ~pair.isin(*VALID_ROLE_TRANSITIONS))
    ).cast("long")


def repair_conversations(
    turns_df: DataFrame, conv_ids_df: DataFrame | None = None
) -> DataFrame:
    """Validate and repair conversations given as `conv_id`, `turn`, `role` and `text` rows, using one shuffle.

    Returns one row per `conv_id`, with counts of `gaps` in the turn numbers, `illegal` role transitions, and turns by
    their first matching fault: `blank`, `duplicate` (same role and text as an earlier turn) or `truncated` (ends
    mid-sentence). The row also has the `cost` and `audit` of the minimum-cost repair, with ties broken by ASCII order,
    and the repaired `turns` as `role` and `text` structs. Each conversation must therefore fit in a single row.
    Processing time is linear in its length.

    A null role or text is treated as empty, and an empty role is not a valid role. Null turn numbers sort first and do
    not create gaps; equal turn numbers are ordered by role and text. Repeated rows count as duplicates, and rows with
    a null id form one conversation. Empty input gives an empty result. Extra columns are ignored regardless of name.

    Args:
        conv_ids_df: Conversations to include even if they have no turns, in which case they are valid.
    """
    flagged_df = _flag_turn_faults(
        normalize_turns(turns_df, conv_ids_df).repartition("conv_id")
    )
    is_duplicate = (col("fault") == "d").alias("is_repeat")
    turn_struct = when(
        isnotnull("text"),
        struct("turn", "role", "text", is_duplicate, "initial", "fault"),
    )
    conversations_df = flagged_df.groupBy("conv_id").agg(
        sort_array(collect_list(turn_struct)).alias("rows")
    )
    search_udf = arrow_udf(_search_repairs, from_arrow_type(_REPAIR_TYPE))
    repairs_df = conversations_df.withColumn(
        "repair",
        search_udf(array_join("rows.initial", ""), array_join("rows.fault", "")),
    )

    def count_faults(fault: str) -> Column:
        return (
            (size("rows") - size(array_remove("rows.fault", fault[0])))
            .cast("long")
            .alias(fault)
        )

    def apply_step(step: Column) -> Column:
        source_turn = get("rows", step["row"])
        role = coalesce(step["role"], source_turn["role"])
        text = coalesce(source_turn["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    turn_numbers = array_distinct(array_compact("rows.turn"))
    gaps = zeroifnull(
        array_max(turn_numbers).cast("decimal(20)")
        - array_min(turn_numbers)
        + 1
        - size(turn_numbers)
    )
    return repairs_df.select(
        "conv_id",
        gaps.try_cast("long").alias("gaps"),
        *map(count_faults, FAULT_TYPES),
        _count_invalid_transitions(col("rows.initial")).alias("illegal"),
        "repair.cost",
        "repair.audit",
        transform("repair.steps", apply_step).alias("turns"),
    )
