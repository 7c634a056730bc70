"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import itertools
import random

import pytest

from reelsift.llm import conversations as ordering
from reelsift.llm import list_ranking, prefix_trie
from reelsift.llm.prefix_trie import build_trie, build_trie_report
from reelsift.session import create_small_df
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.plain_conversations import (
    group_by_conversation,
    make_conversations_df,
    generate_conversation_rows,
    sha256,
    expected_trie_rows,
)

EDGE_CASE_ROWS = [
    (200, None, "user", "First, though unnumbered."),
    (200, -5, None, None),
    (201, 0, "user", "First, though unnumbered."),
    (201, 1, "", ""),
    (202, 0, "user", "Twice."),
    (202, 0, "user", "Twice."),
    (203, 0, "us", "erTwice."),
    (2**63 - 1, 0, "user", "wörd " * 400_000),
    (-(2**63), 7, "user", "wörd " * 400_000),
    (None, 0, "user", "Whose?"),
]


def to_turn_sequences(rows):
    return {
        conv_id: [row[1:] for row in turns]
        for conv_id, turns in group_by_conversation(rows).items()
    }


def test_ranks_shuffled_linked_list_in_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(list_ranking, "BLOCK_ELEMENTS", 150)
    rng = random.Random(2)
    ids = rng.sample(range(10**6), 1000)
    weights = [rng.randint(-9, 9) for _ in range(1000)]
    rows = [
        (node_id, next_id, weight, node_id % 7)
        for node_id, next_id, weight in zip(ids, [*ids[1:], None], weights)
    ]
    links_df = create_small_df(
        spark, "id bigint, next bigint, weight bigint, block int", rows
    )
    expected = list(zip(ids, itertools.accumulate(weights, initial=0)))
    assert_same_rows(
        collect_tuples(list_ranking.prefix_sums(links_df, ["weight"], 7)), expected
    )


@pytest.mark.parametrize("small_limits", [False, True])
def test_trie_matches_brute_force(spark, monkeypatch, small_limits):
    if small_limits:
        monkeypatch.setattr(ordering, "SEGMENT_TURNS", 3)
        monkeypatch.setattr(list_ranking, "BLOCK_ELEMENTS", 60)
        monkeypatch.setattr(prefix_trie, "ID_PART_BITS", 2)
    long_conv_rows = [
        (300 + split, turn, "user", f"é{turn // split}")
        for split in (50, 70)
        for turn in range(80)
    ]
    rows = (
        generate_conversation_rows(
            [1, 1, 2, 3, 4, 6] * 20, 3, ["user", "assistant"], ["Hi.", "Ça va?"]
        )
        + EDGE_CASE_ROWS
        + long_conv_rows
    )
    conv_ids_df = create_small_df(
        spark, "conv_id bigint", [(0,), (400,), (400,), (-50,), (None,)]
    )
    report_df = build_trie_report(
        build_trie(make_conversations_df(spark, rows), conv_ids_df)
    )
    assert_same_rows(
        collect_tuples(report_df),
        expected_trie_rows({400: [], -50: []} | to_turn_sequences(rows)),
    )
    assert {dtype for _, dtype in report_df.dtypes[:-1]} == {"bigint"}


def test_euler_tour_nests_subtrees_and_custom_token_counts_apply(spark):
    texts = {1: "abc", 2: "abd", 3: "ab", 4: "x"}
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, turns in texts.items()
        for turn, text in enumerate(turns)
    ]
    trie = build_trie(make_conversations_df(spark, rows), tokens="10")
    nodes = {texts[node.conv_id][: node.depth]: node for node in trie.nodes.collect()}
    assert sorted(
        pos for node in nodes.values() for pos in (node.entered, node.exited)
    ) == list(range(12))
    for (outer_prefix, outer_node), (inner_prefix, inner_node) in itertools.product(
        nodes.items(), repeat=2
    ):
        assert (
            outer_node.entered <= inner_node.entered < outer_node.exited
        ) == inner_prefix.startswith(outer_prefix)
    assert [nodes[prefix].saved_tokens for prefix in ("", "a", "ab", "abc", "x")] == [
        40,
        40,
        20,
        0,
        0,
    ]
    assert dict(trie.ends.collect()) == {
        conv_id: nodes[turns].key for conv_id, turns in texts.items()
    }


def test_tied_turn_numbers_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 3, "user", "b"),
        (2, 3, "user", "a"),
    ]
    assert sorted(
        collect_tuples(
            build_trie(make_conversations_df(spark, rows)).nodes.select(
                "depth", "n_convs"
            )
        )
    ) == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]


def test_trie_without_turns_is_empty_or_root_only(spark):
    empty_df = make_conversations_df(spark, [])
    assert build_trie_report(build_trie(empty_df)).count() == 0
    conv_ids_df = create_small_df(spark, "conv_id bigint", [(10,), (9,)])
    assert collect_tuples(build_trie_report(build_trie(empty_df, conv_ids_df))) == [
        (9, 0, None, 2, 0, 1, 0, sha256("9,10"))
    ]
