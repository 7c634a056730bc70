import itertools
import math
import random
from collections import defaultdict

import pytest

from reelsift.functions.relevance import Blend
from reelsift.operators import postings, retrieval
from reelsift.plans import search
from reelsift.session import create_small_df
from tests.helpers import assert_same_rows, query_duckdb, collect_tuples

INDEX_SCHEMA = "user_id bigint, title string, rating double, cluster_mean double, predicted_rating double"
REQUESTS_SCHEMA = "query_id bigint, query_text string, user_id bigint"
CLICKED_TITLES_SCHEMA = "query_id bigint, title string"


def to_result_pages(results_df, display_column):
    pages = defaultdict(list)
    for row in sorted(results_df.collect()):
        pages[row.query_id].append((row[display_column], round(row.score, 6)))
    return pages


def test_plain_search_matches_hand_computed_scores(spark, six_dir):
    assert to_result_pages(search.title_search(spark, six_dir), "movie_id") == {
        1: [(1, 1.029619), (3, 0.953753), (4, 0.953753), (2, 0.906065)],
        2: [(1, 0.823696), (2, 0.724852)],
        3: [(1, 1.029619), (2, 0.906065), (6, 0.862919)],
        4: [(5, 1.540445)],
    }


@pytest.mark.parametrize("distinct_impacts", [1, 3, 40])
def test_pruning_long_posting_lists_preserves_top_k_results(
    spark, monkeypatch, distinct_impacts
):
    rng, k = random.Random(3), 5
    term_probs = {"the": 0.9, "of": 0.5, **{f"word{n}": 0.1 / n for n in range(1, 30)}}

    def impact(doc):
        return rng.randint(1, distinct_impacts) / (8 if doc % 7 else -8)

    posting_lists = {
        term: {
            doc: impact(doc) for doc in range(600) if rng.random() < term_probs[term]
        }
        for term in term_probs
    }
    queries = {
        text_id: {
            term: rng.randint(1, 8) / 4
            for term in ["the", *rng.sample(sorted(posting_lists), text_id % 4)]
        }
        for text_id in range(200)
    }
    expected = []
    for text_id, terms in queries.items():
        scores = defaultdict(float)
        for term, weight in terms.items():
            for doc, impact in posting_lists[term].items():
                scores[doc] += weight * impact
        top_docs = sorted(scores, key=lambda doc: (-scores[doc], doc))[:k]
        expected += [
            (text_id, doc, scores[doc], rank) for rank, doc in enumerate(top_docs, 1)
        ]

    joined_pair_counts, add_up = [], retrieval._add_up
    monkeypatch.setattr(retrieval, "PRUNE_FROM_PAIRS", 0)
    monkeypatch.setattr(
        retrieval,
        "_add_up",
        lambda term_weights, *args: joined_pair_counts.append(term_weights.pairs)
        or add_up(term_weights, *args),
    )
    query_term_rows = [
        (text_id, term, weight, len(posting_lists[term]))
        for text_id in queries
        for term, weight in queries[text_id].items()
    ]
    schema = "text_id int, term string, weight double, list_length int"
    weights = retrieval.TermWeights.of(create_small_df(spark, schema, query_term_rows))
    postings = [
        (term, *posting)
        for term in posting_lists
        for posting in posting_lists[term].items()
    ]
    impacts_df = create_small_df(
        spark, "term string, doc_id bigint, impact double", postings
    )
    assert_same_rows(
        collect_tuples(retrieval.top_k_matches(weights, impacts_df, k)), expected
    )
    assert sum(joined_pair_counts) < weights.pairs / 4


def test_pruning_treats_scores_within_float_tolerance_as_ties(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "PRUNE_FROM_PAIRS", 0)
    impacts_df = spark.range(20).selectExpr(
        "'the' AS term", "id AS doc_id", "if(id = 19, 1 + 1e-12, 1D) AS impact"
    )
    query_terms_df = spark.range(1).selectExpr(
        "id AS text_id", "'the' AS term", "1D AS weight", "20L AS list_length"
    )
    top_matches_df = retrieval.top_k_matches(
        retrieval.TermWeights.of(query_terms_df), impacts_df, 3
    )
    assert sorted(row.doc_id for row in top_matches_df.collect()) == [0, 1, 2]


def test_unknown_blend_mode_is_rejected():
    with pytest.raises(ValueError, match="mode"):
        Blend(mode="max")


def test_tuned_weights_improve_mrr_on_held_out_users(spark, large_dir):
    rows = search.tune_search_weights(spark, large_dir).collect()
    assert (
        rows[0].test_requests > 100
        and rows[0].tuned_test_mrr > rows[0].default_test_mrr
    )
