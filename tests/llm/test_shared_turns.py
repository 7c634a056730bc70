"""Tests for conversation prefix deduplication. All chat turns are synthetic."""

from reelsift.llm import cli, shared_turns
from reelsift.llm.shared_turns import (
    SharedTurns,
    restore_turns,
    deduplicate_turn_prefixes,
)
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.plain_conversations import (
    make_conversations_df,
    generate_conversation_rows,
)
from tests.llm.test_prefix_trie import EDGE_CASE_ROWS, to_turn_sequences


def test_deduplicates_prefixes_and_restores_all_conversations(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shared_turns, "BLOCK_MEMBERS", 3)
    monkeypatch.setattr(shared_turns, "STRETCH_MEMBERS", 10)
    tied_rows = [
        (300, 0, "user", "b"),
        (300, 0, "user", "a"),
        (301, 4, "user", "a"),
        (301, 5, "user", "b"),
    ]
    rows = (
        generate_conversation_rows(
            [1, 1, 2, 3, 4, 6] * 20, 3, ["user", "assistant"], ["Hi.", "Ça va?"]
        )
        + EDGE_CASE_ROWS
        + tied_rows
    )
    deduplicate_turn_prefixes(make_conversations_df(spark, rows)).write(str(tmp_path))
    shared = SharedTurns.read(spark, str(tmp_path))
    conversations = to_turn_sequences(rows)

    prefixes = {
        tuple(turns[: turn + 1])
        for turns in conversations.values()
        for turn in range(len(turns))
    }
    stored = collect_tuples(shared.turns.select("turn", "role", "text"))
    assert_same_rows(stored, [(len(prefix) - 1, *prefix[-1]) for prefix in prefixes])
    expected = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    assert_same_rows(collect_tuples(restore_turns(shared)), expected)
    subset = shared._replace(members=shared.members.filter("conv_id % 7 = 0"))
    assert_same_rows(
        collect_tuples(restore_turns(subset)),
        [row for row in expected if row[0] % 7 == 0],
    )


def test_cli_round_trips_empty_input(spark, tmp_path):
    empty_df = make_conversations_df(spark, []).select(
        "conv_id", "turn", "role", "text"
    )
    empty_df.write.parquet(f"{tmp_path}/conversations.parquet")
    cli.main(["chat-share", str(tmp_path), f"{tmp_path}/shared"])
    cli.main(["chat-restore", f"{tmp_path}/shared", "--output", f"{tmp_path}/restored"])
    restored_df = spark.read.parquet(f"{tmp_path}/restored")
    assert restored_df.dtypes == empty_df.dtypes and restored_df.count() == 0
