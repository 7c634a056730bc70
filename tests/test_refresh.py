import numpy as np
import pyarrow.parquet as pq
import pytest
from reelsift.plans import datasets, loading_sql, recommend, search_sql
from tests import brute_force
from tests.helpers import assert_same_rows, query_duckdb, collect_tuples
from tests.test_recommenders import read_factors


def assert_search_results_match_sql(results_df, index_df, data_dir, tmp_path):
    pq.write_table(index_df.toArrow(), tmp_path / "index.parquet")
    plain_sql = f"FROM ({search_sql.TOP_WHOLE_TEXT_MATCHES}) JOIN search_requests USING (query_id) WHERE user_id IS NULL"
    personalized_sql = search_sql.personalized_titles_sql(
        f"FROM '{tmp_path / 'index.parquet'}'"
    )
    assert_same_rows(
        collect_tuples(results_df),
        query_duckdb(
            data_dir, f"SELECT query_id, rank, 'plain', title, score {plain_sql}"
        )
        + query_duckdb(
            data_dir,
            f"SELECT query_id, rank, 'personalized', title, score FROM ({personalized_sql})",
        ),
    )


@pytest.mark.parametrize(
    ("query", "top"),
    [(recommend.top_prediction_enrich, 20), (recommend.prediction_enrich, None)],
)
def test_index_is_enriched_with_top_k_or_all_predictions(
    spark, tiny_dir, query_store, query, top
):
    index_df = query(spark, tiny_dir).drop("title")
    user_ids, users, movie_ids, movies = read_factors(query_store)
    scores = users @ movies.T
    seen_mask = brute_force.pair_mask(
        query_duckdb(tiny_dir, loading_sql.POSITIVES), user_ids, movie_ids
    )
    ratings = {
        row[::2]: None
        for row in brute_force.best_unseen(scores, seen_mask, user_ids, movie_ids, top)
    }
    ratings |= {
        row[:2]: row[4] for row in query_duckdb(tiny_dir, loading_sql.RATINGS_INDEX)
    }
    clipped_scores = {
        (user_ids[u].item(), movie_ids[m].item()): max(score, 0.0)
        for (u, m), score in np.ndenumerate(scores)
    }
    assert_same_rows(
        collect_tuples(index_df),
        [(*pair, rating, clipped_scores.get(pair)) for pair, rating in ratings.items()],
    )


def test_top_k_refresh_limits_predictions_per_user_and_uses_them_in_search(
    spark, tiny_dir, query_store, tmp_path
):
    results_df = recommend.refresh_top_and_search(spark, tiny_dir)
    index_df = query_store["ratings_index"].read()
    initial_df = datasets.initial_index(spark, tiny_dir)
    added_df = index_df.filter("cluster_mean IS NULL").join(
        initial_df, ["user_id", "movie_id"], "anti"
    )
    assert (
        0
        < max(
            row_count
            for user, row_count in added_df.groupBy("user_id").count().collect()
            if user is not None
        )
        <= 20
    )
    assert_search_results_match_sql(results_df, index_df, tiny_dir, tmp_path)


def test_full_refresh_predicts_all_pairs_and_uses_them_in_search(
    spark, six_dir, query_store, tmp_path
):
    results_df = recommend.refresh_and_search(spark, six_dir)
    index_df = query_store["ratings_index"].read()
    assert index_df.filter("predicted_rating IS NOT NULL").count() == 4 * 5
    assert_search_results_match_sql(results_df, index_df, six_dir, tmp_path)
