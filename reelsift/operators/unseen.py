"""Top-k recommendations from shared rankings, without cross joining users with the full ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelsift.operators.ordering import with_row_number
from reelsift.operators.ranking import top_n_per_group
from reelsift.session import broadcast_if_small, sql

# Ranking positions per page; each page's seen positions are stored as a bitmask in one bigint.
_PAGE_SIZE = 64


def top_k_unseen(
    rankings: DataFrame,
    users: DataFrame,
    seen: DataFrame,
    k: int,
    ranking_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` unseen movies from each user's ranking, with a ``rank`` column.

    ``rankings`` must be materialised and contain ``ranking_keys``, a consecutive 1-based ``place`` and ``movie_id``.
    If a user has seen ``n`` ranked movies, their top ``k`` unseen movies are within the first ``n + k`` positions,
    so only those are scanned, page by page. Cost is linear in the ratings plus the output, even for heavy users.
    """
    user_cols = ", ".join(["user_id", *ranking_keys])
    rankings = broadcast_if_small(rankings, rankings.count())
    unseen_positions = sql(
        f"""
        WITH marks AS (
            SELECT user_id, (place - 1) DIV {_PAGE_SIZE} AS page, bit_or(shiftleft(1L, int((place - 1) % {_PAGE_SIZE}))) AS bits
            FROM $seen {"JOIN $users USING (user_id)" if ranking_keys else ""}
            JOIN $charts USING ({", ".join(["movie_id", *ranking_keys])})
            GROUP BY ALL
        ), pages AS (
            SELECT {user_cols}, explode(sequence(0L, (coalesce(marked, 0) + {k - 1}) DIV {_PAGE_SIZE})) AS page
            FROM $users
            LEFT JOIN (SELECT user_id, sum(bit_count(bits)) AS marked FROM marks GROUP BY user_id) USING (user_id)
        )
        SELECT {user_cols}, page * {_PAGE_SIZE} + bit + 1 AS place
        FROM (
            SELECT {user_cols}, page, coalesce(bits, 0L) AS bits
            FROM pages LEFT JOIN marks USING (user_id, page) DISTRIBUTE BY user_id
        )
        LATERAL VIEW explode(sequence(0, least(bit_count(bits) + {k}, {_PAGE_SIZE}) - 1)) AS bit
        WHERE bit_get(bits, bit) = 0
        """,
        charts=rankings,
        users=users,
        seen=seen.selectExpr("user_id", "movie_id"),
    )
    return top_n_per_group(unseen_positions, "user_id", "place", k).join(
        rankings, [*ranking_keys, "place"]
    )


def top_k_popular_unseen(
    positives: DataFrame, users: DataFrame, k: int = 10
) -> DataFrame:
    """Return each user's top ``k`` unseen movies by positive interaction count. ``users`` must be distinct."""
    counts = sql(
        "SELECT movie_id, count(*) AS rater_count FROM $positives GROUP BY movie_id",
        positives=positives,
    )
    ranking = with_row_number(counts, ["rater_count DESC", "movie_id"], "place")
    return top_k_unseen(ranking, users, positives, k).selectExpr(
        "user_id", "rank", "movie_id", "rater_count"
    )
