"""Compress conversations by storing each turn of their prefix trie once, and restore them.

Conversations are numbered in the order in which an Euler tour of the trie visits their final nodes. The conversations
under any node therefore have consecutive numbers, so a stored turn references all of them with a single range.
Restoring takes one range join, regardless of trie depth.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelsift.llm.conversations import segment_conversations
from reelsift.llm.corpus import materialize_and_release
from reelsift.llm.prefix_trie import build_trie
from reelsift.operators.ordering import with_running_total
from reelsift.session import parallelism, sql

# Block size for the range join, so that a text is shuffled once per block instead of once per member.
BLOCK_MEMBERS = 64
# Ranges longer than this are split and repartitioned across the cluster before being exploded into blocks.
STRETCH_MEMBERS = 1 << 20


class SharedTurns(NamedTuple):
    """Prefix-deduplicated conversations, stored as two tables.

    ``members`` maps each ``conv_id`` to a zero-based ``member`` number. ``turns`` stores each ``turn``, ``role`` and
    ``text`` once for the ``n_convs`` members starting at ``first_member``: the conversations that are identical up
    to and including that turn.
    """

    turns: DataFrame
    members: DataFrame

    def write(self, folder: str) -> None:
        """Write both tables as Parquet under ``folder``. They must not already exist."""
        for name, df in self._asdict().items():
            df.write.parquet(f"{folder}/{name}.parquet")

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "SharedTurns":
        return cls(
            *(spark.read.parquet(f"{folder}/{name}.parquet") for name in cls._fields)
        )


def deduplicate_turn_prefixes(turns: DataFrame) -> SharedTurns:
    """Deduplicate shared conversation prefixes in rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Rows are ordered by turn (nulls first), role and text, then renumbered from 0; a duplicate row counts as an
    additional turn. A null role or text becomes an empty string. Rows with a null ``conv_id`` and all other columns
    are dropped. Empty input produces two empty tables.
    """
    normalized = turns.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    ordered = segment_conversations(
        normalized, ["turn NULLS FIRST", "role", "text"]
    ).all()
    ordered = materialize_and_release(
        ordered.selectExpr("conv_id", "position - 1 AS turn", "role", "text")
    )
    trie = build_trie(ordered)
    events = sql(
        """
        SELECT entered, 0 AS is_end, conv_id, depth - 1 AS turn, n_convs FROM $nodes WHERE depth > 0
        UNION ALL
        SELECT entered, 1, e.conv_id, NULL, NULL FROM $ends e JOIN $nodes USING (key)
        """,
        nodes=materialize_and_release(trie.nodes),
        ends=trie.ends,
    )
    numbered = materialize_and_release(
        with_running_total(events, ["entered", "is_end", "conv_id"], "is_end", "ended")
    )
    with_texts = numbered.filter("is_end = 0").join(ordered, ["conv_id", "turn"])
    return SharedTurns(
        with_texts.selectExpr(
            "ended AS first_member", "n_convs", "turn", "role", "text"
        ),
        numbered.filter("is_end = 1").selectExpr("conv_id", "ended - 1 AS member"),
    )


def _split_ranges_by_block(ranges: DataFrame, size: int) -> DataFrame:
    """Split each ``[low, high]`` range into one row per overlapping ``block`` of the given size."""
    blocks = ranges.selectExpr(
        "*", f"explode(sequence(low DIV {size}, high DIV {size})) AS block"
    )
    bounds = (
        f"greatest(low, block * {size}) AS low",
        f"least(high, (block + 1) * {size} - 1) AS high",
    )
    return blocks.selectExpr("* EXCEPT (low, high)", *bounds)


def restore_turns(shared: SharedTurns) -> DataFrame:
    """Reconstruct the ``conv_id``, ``turn``, ``role`` and ``text`` rows. Filter ``members`` to restore a subset."""
    ranges = shared.turns.selectExpr(
        "turn", "role", "text", "first_member AS low", "low + n_convs - 1 AS high"
    )
    is_long = f"high - low >= {STRETCH_MEMBERS}"
    long_range_chunks = _split_ranges_by_block(
        ranges.filter(is_long), STRETCH_MEMBERS
    ).repartition(parallelism(ranges.sparkSession), "block")
    return sql(
        f"""
        SELECT conv_id, turn, role, text
        FROM $pieces JOIN $members ON block = member DIV {BLOCK_MEMBERS} AND member BETWEEN low AND high
        """,
        pieces=_split_ranges_by_block(
            ranges.filter(f"NOT {is_long}").unionByName(
                long_range_chunks.drop("block")
            ),
            BLOCK_MEMBERS,
        ),
        members=shared.members.select("conv_id", "member"),
    )
