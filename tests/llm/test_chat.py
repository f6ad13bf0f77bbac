"""Test role repair against an exhaustive search of valid sequences. All turns are synthetic."""

import math
import random
import re
from itertools import combinations_with_replacement, groupby

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortmill.llm.chat import RepairCosts, cheapest_repair, format_conversations
from tests.llm.support import create_test_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["system", "user", "assistant"]
VALID_ROLE_PATTERN = re.compile("(system )?(user assistant )+")
EDIT_COSTS = st.sampled_from([0.5, 1.0, 2.0, 7.0])


def brute_force_min_cost(roles: list[str], costs: RepairCosts) -> float:
    """Return the minimum edit cost over all order-preserving alignments to valid role sequences."""
    min_cost = math.inf
    for prefix in ([], ["system"]):
        for num_exchanges in range(1, len(roles) + 1):
            target = prefix + ["user", "assistant"] * num_exchanges
            for alignment in combinations_with_replacement(
                range(len(target)), len(roles)
            ):
                num_filled = len(set(alignment))
                cost = (len(target) - num_filled) * costs.insert + (
                    len(roles) - num_filled
                ) * costs.merge
                mismatched = [
                    role for role, pos in zip(roles, alignment) if role != target[pos]
                ]
                cost += sum(
                    costs.relabel if role in ROLES else costs.label
                    for role in mismatched
                )
                min_cost = min(min_cost, cost)
    return min_cost


def render_chatml(*turns: tuple[str, str]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sampled_from([*ROLES, "tool"]), min_size=1, max_size=4),
    st.builds(RepairCosts, EDIT_COSTS, EDIT_COSTS, EDIT_COSTS, EDIT_COSTS),
)
def test_repair_is_valid_and_has_minimum_cost(roles, costs):
    cost, steps = cheapest_repair(tuple(roles), costs)
    assert cost == brute_force_min_cost(roles, costs)
    assert VALID_ROLE_PATTERN.fullmatch(
        "".join(f"{step.role} " for step in steps if step.action != "merge")
    )
    assert [step.turn for step in steps if step.action != "insert"] == list(
        range(len(roles))
    )


def test_renders_each_edit_type_and_edge_case_rows(spark):
    rows = [
        *[(1, 1, " Human", "Hi"), (1, 0, "SYSTEM", "Be kind"), (1, 2, "gpt", "Hello")],
        *[(2, 0, "user", "Hi"), (2, 0, "user", "Hi"), (2, None, "assistant", None)],
        *[(3, 5, "assistant", "Yes"), (3, 5, "user", "Well?")],
        *[(4, 0, None, "Who?"), (4, 1, "assistant", "x" * 100_000)],
        (None, None, "assistant", "Alone"),
    ]
    result = format_conversations(create_test_df(spark, rows, TURN_SCHEMA)).collect()
    role_pair = ["user", "assistant"]
    assert {row.conv_id: row[1:] for row in result} == {
        1: (
            0,
            3,
            0,
            0,
            0,
            0.0,
            ROLES,
            render_chatml(*zip(ROLES, ["Be kind", "Hi", "Hello"])),
        ),
        2: (
            0,
            3,
            1,
            0,
            0,
            1.0,
            role_pair,
            render_chatml(*zip(role_pair, ["Hi\n\nHi", ""])),
        ),
        3: (
            0,
            2,
            0,
            0,
            0,
            0.0,
            role_pair,
            render_chatml(*zip(role_pair, ["Well?", "Yes"])),
        ),
        4: (
            0,
            2,
            0,
            1,
            0,
            0.5,
            role_pair,
            render_chatml(*zip(role_pair, ["Who?", "x" * 100_000])),
        ),
        None: (
            0,
            1,
            0,
            0,
            1,
            2.0,
            role_pair,
            render_chatml(*zip(role_pair, ["", "Alone"])),
        ),
    }


def test_splitting_long_conversations_preserves_repair_cost(sliced_spark):
    rng = random.Random(10)
    lengths = {None: 40, 1: 300, 2: 5, 3: 6, 4: 1, 5: 10}
    chats = {
        conv_id: rng.choices([*ROLES, "tool"], [1, 5, 5, 1], k=n)
        for conv_id, n in lengths.items()
    }
    rows = [
        (conv_id, n, role, f"[{n}]")
        for conv_id, roles in chats.items()
        for n, role in enumerate(roles)
    ]
    rng.shuffle(rows)
    result = format_conversations(
        create_test_df(sliced_spark, rows, TURN_SCHEMA), part_turns=5
    ).collect()
    assert {row.conv_id for row in result} == set(chats)
    result.sort(key=lambda row: (str(row.conv_id), row.part))
    for conv_id, group in groupby(result, lambda row: row.conv_id):
        parts, roles = list(group), chats[conv_id]
        text = "".join(part.text for part in parts)
        turns = re.findall(r"<\|im_start\|>(\w+)\n([^<]*)<\|im_end\|>\n", text)
        assert render_chatml(*turns) == text and VALID_ROLE_PATTERN.fullmatch(
            "".join(f"{role} " for role, _ in turns)
        )
        assert re.findall(r"\[(\d+)\]", text) == list(map(str, range(len(roles))))
        assert (
            sum(part.cost for part in parts)
            == cheapest_repair(tuple(roles), RepairCosts())[0]
        )
        assert max(part.n_turns for part in parts) <= 5


def test_empty_table(spark):
    assert format_conversations(create_test_df(spark, [], TURN_SCHEMA)).collect() == []
