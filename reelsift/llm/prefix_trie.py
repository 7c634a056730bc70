"""Build a prefix trie of conversations and measure the savings from deduplicating shared turns.

Subtree aggregates are computed with an Euler tour (Tarjan and Vishkin, 1985). Every node has an entry arc and an exit
arc, and each arc's successor is derived from the node's first child, next sibling and parent. After list ranking, a
subtree is the range between its root's two arcs. No step depends on the depth or width of the trie.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.conversations import segment_conversations, sha256_concat_by_key
from reelsift.llm.corpus import materialize_and_release
from reelsift.llm.list_ranking import compute_num_blocks, prefix_sums
from reelsift.session import sql

MIN_BLOCKS = 8

# The ids of conversations ending at a node are collected in chunks; ids in a chunk differ only in this many low bits.
ID_PART_BITS = 12

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)

_HASH_FIELDS = ("high", "low")
_EMPTY_PREFIX_KEY = "struct(0L AS high, 0L AS low)"


class Trie(NamedTuple):
    """The trie's ``nodes``, and ``ends``, which maps each ``conv_id`` to the ``key`` of its terminal node.

    A node is a prefix of ``depth`` turns shared by ``n_convs`` conversations. It is identified by its depth and the
    smallest ``conv_id`` among those conversations, whose leading turns provide its text. Two columns aggregate over
    the subtree, including the node itself: ``n_leaves`` counts leaf nodes, and ``saved_tokens`` sums the size of each
    node's last turn times ``n_convs - 1``. ``entered`` and ``exited`` are the positions of the node's arcs in the
    Euler tour; its descendants are the nodes whose ``entered`` lies between the two.
    """

    nodes: DataFrame
    ends: DataFrame


def _fingerprint_turns(turns: DataFrame, tokens: str) -> DataFrame:
    """Reduce each turn to its size and a 128-bit hash, so that text is never shuffled."""
    role = "coalesce(role, '')"
    text = "coalesce(text, '')"
    digest = f"sha2(concat(octet_length({role}), ':', {role}, {text}), 256) AS digest"
    hashed = turns.selectExpr(
        "conv_id", "turn", f"bigint(coalesce({tokens}, 0)) AS tokens", digest
    )
    return hashed.selectExpr(
        "* EXCEPT (digest)",
        "xxhash64(left(digest, 32)) AS high",
        "xxhash64(digest) AS low",
    )


def _compute_prefix_keys(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return one row per conversation and ``depth``, with the prefix ``key`` and a flag for the full conversation.

    A key is the XOR of the hashes of each turn and its position (Zobrist, 1970). Unlike a hash chain, it can be
    computed for all segments of a long conversation in parallel.
    """

    def hash_struct(template: str) -> str:
        return f"struct({', '.join(f'{template.format(half=half)} AS {half}' for half in _HASH_FIELDS)})"

    segmented = segment_conversations(turns, ["turn NULLS FIRST", *_HASH_FIELDS])
    turn_hash = "xxhash64(position, {half})"
    return sql(
        f"""
        WITH carried AS (
            SELECT conv_id, segment + 1 AS segment,
                   {hash_struct("bit_xor(total.{half}) OVER (PARTITION BY conv_id ORDER BY segment)")} AS carry
            FROM (SELECT conv_id, segment, {hash_struct(f"bit_xor({turn_hash})")} AS total FROM $long GROUP BY conv_id, segment)
        ), keyed AS (
            SELECT *, {hash_struct(f"coalesce(carry.{{half}}, 0) ^ bit_xor({turn_hash}) OVER so_far")} AS key
            FROM $ordered LEFT JOIN carried USING (conv_id, segment)
            WINDOW so_far AS (PARTITION BY conv_id, segment ORDER BY position ROWS UNBOUNDED PRECEDING)
        )
        SELECT conv_id, position AS depth, segment, key, {hash_struct(f"key.{{half}} ^ {turn_hash}")} AS parent_key, tokens,
               position = n_turns AS complete
        FROM keyed
        UNION ALL
        SELECT conv_id, 0, 0, {_EMPTY_PREFIX_KEY}, NULL, 0, count(tokens) = 0
        FROM $members WHERE conv_id IS NOT NULL GROUP BY conv_id
        """,
        ordered=segmented.all(),
        long=segmented.long,
        members=(
            turns
            if conv_ids is None
            else turns.unionByName(conv_ids.select("conv_id"), True)
        ),
    )


def _add_tree_pointers(nodes: DataFrame, num_blocks: int) -> DataFrame:
    """Add each node's ``block`` and its parent, ``first_child`` and ``next_sibling`` pointers.

    One node may be the parent of most others. To avoid skew, siblings are linked within each block first, and only
    these sibling groups (``broods``), at most one per block, are shuffled by parent. A conversation's unshared turns
    stay in the same block.
    """
    return sql(
        f"""
        WITH placed AS (SELECT *, int(pmod(xxhash64(conv_id, segment), {num_blocks})) AS block FROM $nodes),
        broods AS (
            SELECT parent_key, block, min(conv_id) AS eldest, count(*) AS size FROM placed WHERE depth > 0 GROUP BY ALL
        )
        SELECT key, conv_id, depth, block, parent_conv_id, n_convs, coalesce(n_children, 0) AS n_children, tokens,
               first_child, coalesce(lead(conv_id) OVER brood, next_brood) AS next_sibling
        FROM placed
        LEFT JOIN (
            SELECT parent_key AS key, min_by(eldest, block) AS first_child, sum(size) AS n_children
            FROM broods GROUP BY parent_key
        ) USING (key)
        LEFT JOIN (
            SELECT parent_key, block, parent_conv_id,
                   lead(eldest) OVER (PARTITION BY parent_key ORDER BY block) AS next_brood
            FROM broods JOIN (SELECT key AS parent_key, conv_id AS parent_conv_id FROM $nodes) USING (parent_key)
        ) USING (parent_key, block)
        WINDOW brood AS (PARTITION BY parent_key, block ORDER BY conv_id)
        """,
        nodes=nodes,
    )


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Build the Euler tour as a linked list, with each node's weights on its entry arc."""

    def arc_id(conv_id: str, depth: str, direction: str) -> str:
        return f"concat('{direction}', {conv_id}, ':', {depth})"

    entry_arc = arc_id("conv_id", "depth", ">")
    exit_arc = arc_id("conv_id", "depth", "<")
    entry_successor = f"coalesce({arc_id('first_child', 'depth + 1', '>')}, {exit_arc})"
    exit_successor = f"coalesce({arc_id('next_sibling', 'depth', '>')}, {arc_id('parent_conv_id', 'depth - 1', '<')})"
    return nodes.selectExpr(
        "block",
        f"""stack(2, {entry_arc}, {entry_successor}, 1L, bigint(n_children = 0), (n_convs - 1) * tokens,
                     {exit_arc}, {exit_successor}, 1L, 0L, 0L) AS (id, next, arcs, leaves, savings)""",
    )


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    tokens: str = "octet_length(text)",
) -> Trie:
    """Build the trie of (role, text) sequences from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conv_ids`` may list additional conversations, which have no turns and end at the root. ``tokens`` is a SQL
    expression for the size of a turn, by default its length in UTF-8 bytes. Sequences are compared by 128-bit hash.

    A null role or text is treated as empty. Rows are ordered by turn, nulls first, with ties broken by hash; a
    duplicate row counts as an additional turn. Rows with a null ``conv_id`` are dropped and other columns are
    ignored. If there are no conversations, the trie has no nodes, not even a root.
    """
    prefixes = materialize_and_release(
        _compute_prefix_keys(
            materialize_and_release(_fingerprint_turns(turns, tokens)), conv_ids
        )
    )
    nodes = materialize_and_release(
        prefixes.groupBy("key", "parent_key", "depth", "segment").agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.max("tokens").alias("tokens"),
        )
    )
    num_blocks = max(MIN_BLOCKS, compute_num_blocks(2 * nodes.count()))
    nodes = materialize_and_release(_add_tree_pointers(nodes, num_blocks))
    # Prefix sums are non-decreasing, so min and max select a node's entry and exit arc respectively.
    nodes_with_totals = sql(
        f"""
        SELECT {", ".join(NODE_COLUMNS)}, tokens, entered, exited, key
        FROM $nodes
        JOIN (
            SELECT substr(id, 2) AS node, min(arcs_before) AS entered, max(arcs_before) AS exited,
                   max(leaves_before) - min(leaves_before) AS n_leaves,
                   max(savings_before) - min(savings_before) AS saved_tokens
            FROM $tour GROUP BY 1
        ) ON node = concat(conv_id, ':', depth)
        """,
        nodes=nodes,
        tour=prefix_sums(
            _build_euler_tour(nodes), ["arcs", "leaves", "savings"], num_blocks
        ),
    )
    return Trie(nodes_with_totals, prefixes.filter("complete").select("conv_id", "key"))


def build_trie_report(trie: Trie) -> DataFrame:
    """Return each node's metrics and ``ends_sha256``, a hash of the sorted, comma-joined ids that end there."""
    id_chunks = trie.ends.groupBy(
        "key", F.shiftright("conv_id", ID_PART_BITS).alias("part")
    ).agg(F.expr("array_join(sort_array(collect_list(conv_id)), ',') AS text"))
    with_ends = trie.nodes.join(
        sha256_concat_by_key(id_chunks, "key", ","), "key", "left"
    )
    return with_ends.selectExpr(
        *NODE_COLUMNS, "coalesce(sha256, sha2('', 256)) AS ends_sha256"
    )
