from collections import Counter

import numpy as np

from reelsift.plans import loading_sql, reports, reports_sql
from tests.helpers import query_duckdb, collect_tuples


def test_approx_distinct_counts_are_within_five_percent(spark, large_dir):
    exact_rows = query_duckdb(
        large_dir,
        f"""
        SELECT genre, count(*), count(DISTINCT user_id), count(DISTINCT movie_id)
        FROM (
            SELECT *, {reports_sql.GENRE_BUCKET} AS genre
            FROM ratings LEFT JOIN ({loading_sql.CATALOG}) USING (movie_id) WHERE user_id IS NOT NULL
        ) GROUP BY genre
        """,
    )
    approx_rows = collect_tuples(reports.approx_distinct_raters(spark, large_dir))
    for actual, expected in zip(sorted(approx_rows), sorted(exact_rows), strict=True):
        assert actual[:2] == expected[:2]
        assert all(
            abs(estimate - count) <= max(0.05 * count, 2)
            for estimate, count in zip(actual[2:], expected[2:])
        )


def test_approx_heavy_keys_includes_all_heavy_hitters_and_excludes_rare_keys(
    spark, large_dir
):
    ratings = query_duckdb(large_dir, "SELECT movie_id, user_id FROM ratings")
    counts = Counter(
        key
        for movie, user in ratings
        for key in [("movie", movie), ("user", user)]
        if key[1] is not None
    )
    heavy_hitters = collect_tuples(reports.approx_heavy_keys(spark, large_dir))
    assert {row[:2] for row in heavy_hitters} >= {
        key for key, count in counts.items() if count >= 0.001 * len(ratings)
    }
    for kind, entity, estimate, total in heavy_hitters:
        assert total == len(ratings) and counts[kind, entity] >= 0.0005 * total >= abs(
            estimate - counts[kind, entity]
        )


def test_approx_quantile_rank_error_is_within_half_a_percentile(spark, data_dir):
    index = query_duckdb(
        data_dir,
        f"SELECT rating, cluster_mean, predicted_rating FROM ({loading_sql.PATCHED_INDEX})",
    )
    signals = dict(
        zip(
            ["rating", "cluster_mean", "predicted_rating"],
            np.array(index, dtype=float).T,
        )
    )
    quantiles = collect_tuples(reports.approx_signal_quantiles(spark, data_dir))
    assert len({row[:2] for row in quantiles}) == len(quantiles) == 21
    for name, percentile, count, estimate in quantiles:
        values = signals[name][~np.isnan(signals[name])]
        assert count == len(values) and estimate in values
        assert (
            100 * np.mean(values < estimate) - 0.5
            <= percentile
            <= 100 * np.mean(values <= estimate) + 0.5
        )
