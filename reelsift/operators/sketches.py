"""Approximate statistics from fixed-size, mergeable sketches, for sizing jobs without shuffling their input."""

from pyspark.sql import DataFrame

from reelsift.functions.relevance import SIGNALS
from reelsift.functions.text import genre_buckets
from reelsift.session import sql

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def distinct_raters(
    catalog: DataFrame, ratings: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """Return each genre's exact rating count and HyperLogLog++ estimates of its distinct users and movies."""
    return sql(
        f"""
        SELECT genre, max(lines) AS line_count,
               max(estimate) FILTER (WHERE side = 0) AS user_estimate,
               max(estimate) FILTER (WHERE side = 1) AS movie_estimate
        FROM (
            SELECT genre, side, count(*) AS lines, approx_count_distinct(id, {relative_error}) AS estimate
            FROM $ratings LEFT JOIN $catalog USING (movie_id)
            LATERAL VIEW explode({genre_buckets("genres")}) AS genre
            LATERAL VIEW posexplode(array(user_id, movie_id)) AS side, id
            WHERE user_id IS NOT NULL
            GROUP BY genre, side
        )
        GROUP BY genre
        """,
        catalog=catalog,
        ratings=ratings,
    )


def find_heavy_hitters(ratings: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every movie and user with at least ``min_share`` of all rows, and none with less than half of that.

    A frequent-items sketch that tracks ``20 / min_share`` ids has an error below ``min_share / 4`` of the row count,
    so a threshold of three quarters of ``min_share`` satisfies both guarantees.
    """
    max_items_tracked = round(20 / min_share)
    top_k = round(2 / min_share)
    return sql(
        f"""
        SELECT kind, top.item AS entity_id, top.count AS line_estimate, total_lines
        FROM (
            SELECT count(*) AS total_lines, approx_top_k(movie_id, {top_k}, {max_items_tracked}) AS movies,
                   approx_top_k(user_id, {top_k}, {max_items_tracked}) FILTER (WHERE user_id IS NOT NULL) AS users
            FROM $ratings
        )
        LATERAL VIEW stack(2, 'movie', movies, 'user', users) AS kind, tops
        LATERAL VIEW explode(tops) AS top
        WHERE top.count >= {0.75 * min_share}D * total_lines
        """,
        ratings=ratings,
    )


def signal_quantiles(index: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the ``PERCENTILES`` of each search signal, with a rank error of at most ``1 / accuracy``."""
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    signal_structs = ", ".join(
        f"struct('{name}' AS field_name, count({name}) AS value_count,"
        f" percentile_approx({name}, array({probabilities}), {accuracy}) AS estimates)"
        for name in SIGNALS
    )
    return sql(
        f"""
        SELECT field_name, array{PERCENTILES}[place] AS percentile, value_count, estimate
        FROM (SELECT array({signal_structs}) AS signals FROM $index)
        LATERAL VIEW inline(signals) AS field_name, value_count, estimates
        LATERAL VIEW posexplode(estimates) AS place, estimate
        """,
        index=index,
    )
