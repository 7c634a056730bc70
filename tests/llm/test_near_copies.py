import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsift.llm import near_copies, queries, queries_sql, relay, set_relations
from reelsift.llm.batches import lengths_to_bounds
from reelsift.llm.components import connected_components
from reelsift.llm.near_copies import find_near_duplicates
from reelsift.llm.relay import opened
from reelsift.session import create_small_df
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.helpers import (
    make_documents_df,
    query_duckdb,
    generate_text,
    get_data_dir,
    words,
)


def brute_force_near_duplicates(rows, threshold=Fraction(3, 4), shingle_size=5):
    shingles = {}
    for doc_id, text in rows:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
    link_counts, components = dict.fromkeys(shingles, 0), {
        doc_id: {doc_id} for doc_id in shingles
    }
    for (a, left), (b, right) in itertools.combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), link_counts[doc_id])
        for doc_id in shingles
    ]


def generate_near_duplicates(count, seed):
    """Generate texts with a shared passage by repeated copying and editing, leaving many pairs near the threshold."""
    rng = random.Random(seed)
    shared_passage = words(12, seed)
    texts = [words(rng.randint(1, 70), seed + i) + shared_passage for i in range(1, 9)]
    while len(texts) < count:
        text = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.choice([0, len(text), rng.randrange(len(text))])
            text[pos : pos + rng.randint(0, 2)] = rng.choices(
                ["x", "y", str(len(texts))], k=rng.randint(0, 3)
            )
        texts.append(text)
    return list(zip(rng.sample(range(-(2**61), 2**61), count), map(" ".join, texts)))


def test_near_duplicate_groups_match_reference_sql(spark):
    result_df = queries.near_copy_groups(spark, get_data_dir("sf0.01"))
    assert_same_rows(
        collect_tuples(result_df),
        query_duckdb(get_data_dir("sf0.01"), queries_sql.NEAR_COPY_GROUPS),
    )


def test_edge_cases_and_threshold_ties_match_brute_force(spark):
    long_text = generate_text(40_000, 1)
    body = generate_text(10, 2)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "É",
        "é",
        "one two",
        "a b",
        "a b",
        "a a a a a a a",
        "a a a a a",
    ]
    texts += [long_text, long_text + " end", "1 2 3 4 5 6 7", "1 2 3 4 5 6 7 8"]
    # These share 3/4 of their shingles, but both have unique ones, so Jaccard similarity is below the threshold.
    texts += [f"{body} p q", f"{body} r s"]
    rows = list(enumerate(texts))
    actual = sorted(
        collect_tuples(
            find_near_duplicates(
                make_documents_df(spark, [*rows, rows[7], (None, "one")]),
                count_links=True,
            )
        )
    )
    assert actual == brute_force_near_duplicates(rows)
    assert [row[2] for row in actual[12:]] == [12, 12, 14, 14, 16, 17]


@pytest.fixture
def one_large_group(spark, tmp_path):
    """Return 3,000 documents that each differ from the same base text by two words."""
    base_words = words(160, 3)
    edits = random.Random(3).sample(list(itertools.combinations(range(160), 2)), 3000)
    variants = (
        " ".join(
            f"new{positions}" if i in positions else word
            for i, word in enumerate(base_words)
        )
        for positions in edits
    )
    texts = [variant.replace(", ", ",") for variant in variants]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    return spark.read.parquet(str(tmp_path))


@pytest.fixture
def link_rows(monkeypatch):
    """Capture the link DataFrames produced by the similarity join."""
    link_dfs, original_links = [], near_copies._links
    monkeypatch.setattr(
        near_copies,
        "_links",
        lambda *args: link_dfs.append(original_links(*args)) or link_dfs[-1],
    )
    return link_dfs


def test_counts_links_without_materializing_all_pairs(one_large_group, link_rows):
    result_df = (
        find_near_duplicates(one_large_group, count_links=True)
        .select("component_id", "n_links")
        .distinct()
    )
    assert collect_tuples(result_df) == [(0, 2999)] and link_rows[0].count() < 30 * 3000


def test_join_scales_linearly_for_component_with_many_families(
    one_large_group, link_rows, monkeypatch
):
    monkeypatch.setattr(near_copies, "GROUP_SETS", 30)
    monkeypatch.setattr(near_copies, "CROWDED_GROUPS", 1)
    candidate_dfs = []
    original_candidates = near_copies._candidates
    monkeypatch.setattr(
        near_copies,
        "_candidates",
        lambda df: candidate_dfs.append(original_candidates(df)) or candidate_dfs[-1],
    )
    assert collect_tuples(
        find_near_duplicates(one_large_group).select("component_id").distinct()
    ) == [(0,)]
    assert link_rows[0].count() <= 3 * 3000 and candidate_dfs[0].count() < 5 * 100


def test_all_to_all_routing_delivers_every_message_with_linear_shuffle_row_count(
    spark, monkeypatch
):
    monkeypatch.setattr(relay, "MOST_TASKS", 4)
    monkeypatch.setattr(relay, "FAN_OUT", 20)
    hop_dfs = []
    partition_rows = relay.dealt
    shuffle_row_counts = []
    monkeypatch.setattr(
        relay,
        "dealt",
        lambda df, *args: hop_dfs.append(df) or partition_rows(df, *args),
    )
    for num_nodes in (45, 90):

        def send_to_all(block, num_nodes=num_nodes):
            return pa.table(
                {
                    "a": np.repeat(block["id"].to_numpy(), num_nodes),
                    "b": np.arange(num_nodes, dtype=np.int32),
                }
            )

        def unpack_messages(key: tuple[pa.Scalar], received: pa.Table) -> pa.Table:
            messages = opened(received)
            return messages.append_column("node", pa.repeat(key[0], len(messages)))

        senders = partition_rows(
            spark.range(num_nodes).selectExpr("int(id) AS id"), "id", num_nodes
        )
        routed = relay.route_messages(
            senders, send_to_all, "a int, b int", "a", "b", num_nodes
        )
        actual = collect_tuples(
            routed.applyInArrow(unpack_messages, "a int, b int, node int")
        )
        assert sorted(actual) == [
            (a, b, b) for a in range(num_nodes) for b in range(num_nodes)
        ]
        shuffle_row_counts.append(hop_dfs.pop().count() + hop_dfs.pop().count())
    assert (
        shuffle_row_counts[1] < 2.3 * shuffle_row_counts[0]
        and shuffle_row_counts[1] <= 2 * 20 * 90
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(-6, 6), min_size=1), min_size=1, max_size=10))
def test_pivot_based_intersection_sizes_are_exact(sets):
    sizes = np.array(list(map(len, sets)))
    elements = np.concatenate(list(map(sorted, sets)))
    family_results = set_relations.build_set_families(
        np.arange(len(sets)),
        sizes,
        sizes,
        elements,
        lengths_to_bounds(sizes),
        Fraction(3, 4),
    )
    families = [family for family, _ in family_results]
    assert sorted(np.concatenate([family.ids for family in families])) == list(
        range(len(sets))
    )
    for left, right in itertools.product(families, repeat=2):
        expected = [[len(sets[a] & sets[b]) for b in right.ids] for a in left.ids]
        assert (
            set_relations.compute_intersection_sizes(left, right).tolist() == expected
        )


ENTRIES_STRATEGY = st.lists(
    st.tuples(st.integers(0, 2), st.integers(1, 6), st.integers(0, 8)), max_size=20
)


@settings(deadline=None)
@given(ENTRIES_STRATEGY, ENTRIES_STRATEGY)
def test_inverted_index_probe_with_skipping_matches_brute_force(index, probes):
    entries = (
        set_relations.PostingEntries(*np.array(rows, int).reshape(-1, 3).T)
        for rows in (index, probes)
    )
    actual = set_relations.probe_inverted_index(*entries)
    pairs = itertools.product(enumerate(index), enumerate(probes))
    assert sorted(zip(*actual)) == [
        (i, j)
        for (i, a), (j, b) in pairs
        if a[0] == b[0] and a[1] <= b[2] and b[1] <= a[2]
    ]


def test_connected_components_on_chain_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(150)]
        + [(900, leaf) for leaf in range(500, 800)]
        + [(999, 999)]
    )
    expected = [(node, 0) for node in range(151)] + [
        (node, 500) for node in [*range(500, 800), 900]
    ]
    assert_same_rows(
        collect_tuples(
            connected_components(create_small_df(spark, "a bigint, b bigint", edges))
        ),
        expected,
    )
