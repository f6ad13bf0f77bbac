"""Chat formatting: repair each conversation's role sequence at minimum cost, then render it.

A valid conversation has an optional system turn followed by alternating user and assistant turns,
starting with the user and ending with the assistant. This is modelled as a state machine whose
state is the latest role. Dynamic programming decides whether to keep each turn, relabel it or merge
it into the previous turn, and where to insert empty turns. Text is never dropped or reordered.

Short conversations are aggregated in a single shuffle. Long ones are split into parts. A matrix of
minimum state-to-state costs is computed for each part, the optimal boundary states are derived from
these small matrices, and the parts are then repaired independently. The total cost is still
globally minimal.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from cohortmill.functions.numbers import floor_div
from cohortmill.llm.arrays import lists_to_matrix
from cohortmill.llm.shipping import make_batch_udf
from cohortmill.operators.joins import salted_join
from cohortmill.operators.ordered import partition_by_order
from cohortmill.storage import materialize

START, SYSTEM, USER, ASSISTANT = STATES = ("start", "system", "user", "assistant")
ROLE_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
# Common role aliases. These are valid and incur no repair cost.
ROLE_ALIASES = {"human": USER, "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT}

_REPAIR_SCHEMA = "struct<cost: double, steps: array<struct<action: string, role: string, turn: int>>>"
_STEP_TYPE = pa.struct({"action": pa.string(), "role": pa.string(), "turn": pa.int32()})


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each edit operation. All costs must be positive.

    Merging a turn into one with a different role also incurs the relabelling cost. ``label``
    applies instead of ``relabel`` when the turn's role is null or unknown.
    """

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 3.5
    label: float = 0.5


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for rendering a turn (default: ChatML). ``joiner`` separates merged texts."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_turn: str = "<|im_end|>\n"
    joiner: str = "\n\n"


class RepairStep(NamedTuple):
    """A single edit, with the resulting ``role`` and the input ``turn`` index (None for inserts)."""

    action: str
    role: str
    turn: int | None


def format_conversations(
    turns_df: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    *,
    part_turns: int = 1_024,
) -> DataFrame:
    """Repair and render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per conversation part of up to ``part_turns`` turns, with ``conv_id``, ``part``
    (zero-based), ``n_turns``, ``n_merged``, ``n_relabelled``, ``n_inserted``, ``cost``, the repaired
    ``roles`` and the rendered ``text``. Concatenating the parts in order gives the full transcript.

    Turns are sorted by ``turn``, nulls last, with ties broken by role and text hash. Duplicate rows
    are kept as separate turns. Roles are trimmed and case-insensitive. Null text is treated as
    empty, and text is not escaped. Rows with a null ``conv_id`` form one conversation. Other columns
    are ignored, and empty input gives an empty result.
    """
    role = lower(trim(coalesce("role", lit(""))))
    aliases = [when(role == alias, name) for alias, name in ROLE_ALIASES.items()]
    role = coalesce(*aliases, role)
    sort_key = struct(
        col("turn").isNull().alias("unnumbered"),
        col("turn"),
        array_position(lit(list(STATES)), role).alias("role_rank"),
        xxhash64("text").alias("digest"),
    )
    text = coalesce("text", lit(""))
    cleaned_df = turns_df.select(
        "conv_id", sort_key.alias("place"), role.alias("role"), text.alias("text")
    )

    repair_udf = make_batch_udf(
        turns_df.sparkSession, _repairs, _REPAIR_SCHEMA, costs=costs
    )
    parts_df = _split_conversations(cleaned_df, costs, part_turns)
    repaired_df = parts_df.withColumn(
        "repair", repair_udf("turns.role", "entry", "exit")
    )
    steps = col("repair.steps")

    def count_steps(action: str) -> Column:
        return size(F.filter(steps, lambda step: step["action"] == action)).cast("long")

    return repaired_df.select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        count_steps("merge").alias("n_merged"),
        count_steps("relabel").alias("n_relabelled"),
        count_steps("insert").alias("n_inserted"),
        col("repair.cost").alias("cost"),
        F.filter(steps, lambda step: step["action"] != "merge")["role"].alias("roles"),
        _render_steps(steps, template).alias("text"),
    )


@lru_cache(maxsize=256)
def cheapest_repair(
    roles: tuple[str, ...], costs: RepairCosts, entry: str = START, end: str = ASSISTANT
) -> tuple[float, list[RepairStep]]:
    """Return the minimum repair cost from state ``entry`` to ``end`` and the edits that achieve it."""
    cost, backpointer = _find_min_cost_paths(roles, costs, entry).get(
        end, (math.inf, None)
    )
    steps = []
    while backpointer:
        backpointer, step = backpointer
        steps.append(step)
    return cost, steps[::-1]


def _find_min_cost_paths(
    roles: tuple[str, ...], costs: RepairCosts, entry: str
) -> dict[str, tuple]:
    """Map each reachable end state to its minimum cost and a linked list of repair steps."""

    def relax_edge(
        paths: dict, cost: float, backpointer: tuple | None, step: RepairStep
    ) -> None:
        if step.role not in paths or cost < paths[step.role][0]:
            paths[step.role] = cost, (backpointer, step)

    def add_insertions(paths: dict) -> dict:
        # Visiting states in this order finds every cost-reducing chain of insertions in one pass.
        for state in STATES:
            if state in paths:
                cost, backpointer = paths[state]
                for next_role in ROLE_TRANSITIONS[state]:
                    relax_edge(
                        paths,
                        cost + costs.insert,
                        backpointer,
                        RepairStep("insert", next_role, None),
                    )
        return paths

    paths = add_insertions({entry: (0.0, None)})
    for turn, role in enumerate(roles):
        relabel_cost = costs.relabel if role in STATES[1:] else costs.label
        next_paths: dict = {}
        for state, (cost, backpointer) in paths.items():
            for next_role in ROLE_TRANSITIONS[state]:
                action, step_cost = (
                    ("keep", 0) if next_role == role else ("relabel", relabel_cost)
                )
                relax_edge(
                    next_paths,
                    cost + step_cost,
                    backpointer,
                    RepairStep(action, next_role, turn),
                )
            if state != START:
                step_cost = costs.merge + (relabel_cost if state != role else 0)
                relax_edge(
                    next_paths,
                    cost + step_cost,
                    backpointer,
                    RepairStep("merge", state, turn),
                )
        paths = add_insertions(next_paths)
    return paths


def _split_conversations(
    turns_df: DataFrame, costs: RepairCosts, part_turns: int
) -> DataFrame:
    """Return one row per part with sorted ``turns``, ``entry`` and ``exit`` states and ``is_last``."""
    sorted_turns = sort_array(collect_list(struct("place", "role", "text"))).alias(
        "turns"
    )
    single_part_columns = {
        "part": lit(0).cast("long"),
        "entry": lit(START),
        "exit": lit(ASSISTANT),
        "is_last": lit(True),
    }
    turn_counts_df = turns_df.groupBy("conv_id").count()
    long_convs_df = materialize(
        turn_counts_df.where(col("count") > part_turns), "long-conversations"
    )
    if long_convs_df.isEmpty():
        return (
            turns_df.groupBy("conv_id")
            .agg(sorted_turns)
            .withColumns(single_part_columns)
        )

    joined_df = salted_join(
        turns_df, long_convs_df, "conv_id", "left", nulls_match=True
    )
    is_long = col("count").isNotNull()
    single_part_df = (
        joined_df.where(~is_long)
        .groupBy("conv_id")
        .agg(sorted_turns)
        .withColumns(single_part_columns)
    )
    numbered_df = (
        partition_by_order(joined_df.where(is_long), "conv_id", "place")
        .position("number")
        .rows
    )
    part_index = floor_div(col("number") - 1, part_turns).alias("part")
    parts_df = materialize(
        numbered_df.groupBy("conv_id", part_index).agg(sorted_turns), "parts"
    )

    transition_costs_udf = make_batch_udf(
        turns_df.sparkSession, _crossing_costs, "array<double>", costs=costs
    )
    boundaries_df = (
        parts_df.select(
            "conv_id", "part", transition_costs_udf("turns.role").alias("costs")
        )
        .groupBy("conv_id")
        .applyInArrow(
            _choose_boundary_states, single_part_df.drop("turns").schema.toNullable()
        )
    )
    join_key = struct("conv_id", "part").alias("key")
    multi_part_df = parts_df.select(join_key, "turns").join(
        boundaries_df.select(join_key, "*"), "key"
    )
    return single_part_df.unionByName(multi_part_df.drop("key"))


def _crossing_costs(role_lists: pa.Array, costs: RepairCosts) -> pa.Array:
    """Return each part's matrix of minimum state-to-state costs, flattened in row-major order."""
    cost_matrices = []
    for roles in role_lists.to_pylist():
        paths_by_entry = [_find_min_cost_paths(roles, costs, entry) for entry in STATES]
        cost_matrices.append(
            [
                paths.get(state, [math.inf])[0]
                for paths in paths_by_entry
                for state in STATES
            ]
        )
    return pa.array(cost_matrices, pa.list_(pa.float64()))


def _choose_boundary_states(parts: pa.Table) -> pa.Table:
    """Choose entry and exit states for one conversation's parts using the Viterbi algorithm."""
    parts = parts.sort_by("part")
    min_costs = np.where(np.array(STATES) == START, 0.0, math.inf)
    backpointers = np.empty((parts.num_rows, len(STATES)), np.int8)
    for part_index, transition_costs in enumerate(lists_to_matrix(parts["costs"])):
        total_costs = min_costs[:, None] + transition_costs.reshape(len(STATES), -1)
        backpointers[part_index], min_costs = total_costs.argmin(
            axis=0
        ), total_costs.min(axis=0)
    boundary_states = [STATES.index(ASSISTANT)]
    for predecessors in backpointers[::-1]:
        boundary_states.append(predecessors[boundary_states[-1]])
    state_names = [STATES[state] for state in reversed(boundary_states)]
    is_last = np.arange(parts.num_rows) == parts.num_rows - 1
    return pa.table(
        [parts["conv_id"], parts["part"], state_names[:-1], state_names[1:], is_last],
        ["conv_id", "part", "entry", "exit", "is_last"],
    )


def _repairs(
    roles: pa.Array, entries: pa.Array, exits: pa.Array, costs: RepairCosts
) -> pa.Array:
    parts = zip(roles.to_pylist(), entries.to_pylist(), exits.to_pylist())
    repairs = [
        cheapest_repair(tuple(part_roles), costs, entry, end)
        for part_roles, entry, end in parts
    ]
    return pa.array(
        repairs, pa.struct({"cost": pa.float64(), "steps": pa.list_(_STEP_TYPE)})
    )


def _render_steps(steps: Column, template: ChatTemplate) -> Column:
    """Render a part's repair steps as text using ``template``.

    Closing a turn is deferred until the next one opens, since the next part may merge into it.
    """

    def render_step(step: Column, index: Column) -> Column:
        closing = when((index > 0) | (col("entry") != START), template.after_turn)
        header = lit(template.before_role), step["role"], lit(template.after_role)
        opening = concat_ws("", closing, *header)
        prefix = when(step["action"] == "merge", template.joiner).otherwise(opening)
        return concat_ws("", prefix, get("turns", step["turn"])["text"])

    suffix = when(col("is_last"), template.after_turn)
    return concat_ws("", transform(steps, render_step), suffix)
