"""Tests for conversation repair. All chat turns are synthetic."""

import itertools
import random

import pytest

from reelsift.llm import conversation_repair, trails
from reelsift.llm import conversations as ordering
from reelsift.llm.conversation_repair import (
    plan_edits,
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from reelsift.llm.trails import Trail
from tests.helpers import assert_same_rows, get_executed_plan, collect_tuples
from tests.llm.plain_conversations import (
    find_best_repair,
    group_by_conversation,
    make_conversations_df,
    generate_conversation_rows,
    expected_repair_row,
)

ROLES = ["user", "user", "assistant", "assistant", "system", "tool", "agent", None]
TEXTS = [
    f"Line {number}{end}" for number in range(12) for end in (".", "?\n", "!", "")
] + ["", " \t", None]

EDGE_CASE_ROWS = [
    (100, None, "user", "No number."),
    (100, None, "assistant", "Nor here."),
    (101, 0, "user", "Twice."),
    (101, 0, "user", "Twice."),
    (101, 0, "assistant", "Same turn.\x0b\x0c"),
    (102, 0, None, None),
    (103, -(2**63), "user", "Früh… 😀"),
    (103, 2**63 - 1, "assistant", "No-break space.\u00a0"),
    (104, 0, "user", "word " * 400_000 + "."),
    (104, 5, "", "v."),
    (None, 0, "user", "Whose?"),
]


def parse_turn_pattern(pattern):
    roles = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}
    return [
        (
            roles[letter.lower()],
            "" if letter == "x" else f"{position}{'' if letter.isupper() else '.'}",
        )
        for position, letter in enumerate(pattern)
    ]


def test_edit_plans_match_exhaustive_search():
    for length in range(5):
        for pattern in map("".join, itertools.product("suaoUAx", repeat=length)):
            assert (
                plan_edits(pattern + "$")[:2]
                == find_best_repair(parse_turn_pattern(pattern), exhaustive=True)[:2]
            ), pattern


@pytest.mark.parametrize("modulus", [trails.HASH_MODULUS, 3, 1])
def test_long_plans_break_ties_correctly_despite_hash_collisions(monkeypatch, modulus):
    monkeypatch.setattr(trails, "HASH_MODULUS", modulus)
    rng = random.Random(modulus)
    for _ in range(25):
        pattern = "".join(rng.choices("uuuuaaaaosSUAx", k=rng.randint(20, 120)))
        assert (
            plan_edits(pattern + "$")[:2]
            == find_best_repair(parse_turn_pattern(pattern), exhaustive=False)[:2]
        ), pattern


@pytest.mark.parametrize("modulus", [trails.HASH_MODULUS, 2])
def test_trails_compare_lexicographically(monkeypatch, modulus):
    monkeypatch.setattr(trails, "HASH_MODULUS", modulus)
    rng, cases = random.Random(1), [(Trail(0), [])]
    for _ in range(300):
        (parent, symbols), symbol = rng.choice(cases[-6:]), rng.randrange(2)
        cases.append((Trail(0, symbol, parent), [*symbols, symbol]))
    for (left, left_symbols), (right, right_symbols) in itertools.product(
        cases[::3], repeat=2
    ):
        assert (left < right) == (left_symbols < right_symbols)


def test_repairs_example_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hello?"),
        (1, 3, "user", "Hi there!"),
        (1, 6, "user", "And the"),
    ]
    repairs_df = repair_conversations(make_conversations_df(spark, rows))
    assert collect_tuples(build_repair_report(repairs_df).drop("repaired_sha256")) == [
        (1, 2, 0, 1, 1, 3, 5, "KKDRD")
    ]
    expected = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 2, "assistant", "Hi there!"),
    ]
    assert sorted(collect_tuples(explode_repaired_turns(repairs_df))) == expected


@pytest.mark.parametrize("segment_turns", [ordering.SEGMENT_TURNS, 4])
def test_repairs_match_brute_force_regardless_of_segment_size(
    spark, monkeypatch, segment_turns
):
    monkeypatch.setattr(ordering, "SEGMENT_TURNS", segment_turns)
    monkeypatch.setattr(conversation_repair, "FAN_IN", 5)
    rows = (
        generate_conversation_rows([*range(1, 13)] * 6 + [130], 1, ROLES, TEXTS)
        + EDGE_CASE_ROWS
        + [(105, 1, "user", " ")] * 30
    )
    repairs_df = repair_conversations(make_conversations_df(spark, rows))
    grouped = group_by_conversation(rows)
    assert_same_rows(
        collect_tuples(build_repair_report(repairs_df)),
        [expected_repair_row(*item) for item in grouped.items()],
    )
    expected = [
        (conv_id, turn_number, *turn)
        for conv_id, conv_rows in grouped.items()
        for turn_number, turn in enumerate(
            find_best_repair([row[1:] for row in conv_rows], exhaustive=False)[2]
        )
    ]
    assert_same_rows(collect_tuples(explode_repaired_turns(repairs_df)), expected)
    assert repairs_df.selectExpr("max(length(replace(audit, 'I')))").first()[0] == min(
        segment_turns, 130
    )


def test_short_conversations_use_one_shuffle_and_one_udf_pass(spark):
    plan = get_executed_plan(
        build_repair_report(
            repair_conversations(make_conversations_df(spark, EDGE_CASE_ROWS[:5]))
        )
    )
    assert (plan.count("Exchange hashpartitioning"), plan.count("ArrowEvalPython")) == (
        1,
        1,
    )


def test_empty_input_returns_no_rows(spark):
    repairs_df = repair_conversations(make_conversations_df(spark, []))
    assert (
        build_repair_report(repairs_df).count()
        == explode_repaired_turns(repairs_df).count()
        == 0
    )
