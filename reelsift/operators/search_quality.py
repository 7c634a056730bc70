"""Evaluate search results against relevance judgments derived from clicks."""

from pyspark.sql import DataFrame

from reelsift.session import sql

RANK_CUTOFF = 10


def build_relevance_judgments(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct titles clicked for each request, with a ``gain`` of 2 if played and 1 otherwise."""
    return sql(
        """
        SELECT query_id, title, max(if(action = 'play', 2, 1)) AS gain
        FROM $clicks JOIN $catalog USING (movie_id) WHERE title IS NOT NULL GROUP BY query_id, title
        """,
        clicks=clicks,
        catalog=catalog,
    )


def compute_ranking_metrics(
    requests: DataFrame,
    results: DataFrame,
    judgments: DataFrame,
    cutoff: int = RANK_CUTOFF,
) -> DataFrame:
    """Compute reciprocal rank and NDCG for each ``query_id`` and ``search_mode`` in ``requests``.

    Duplicate titles count once, at their best rank. Requests without a relevant title are excluded.
    """
    # The ideal ranking lists played titles first, so its DCG follows from the played and relevant counts alone.
    ideal_dcg = " + ".join(
        f"(int(relevant >= {n}) + int(played >= {n})) / log2({n + 1})"
        for n in range(1, cutoff + 1)
    )
    return sql(
        f"""
        SELECT query_id, search_mode, relevant, coalesce(found, 0) AS found,
               coalesce(1 / best_rank, 0) AS reciprocal_rank, coalesce(gained, 0) / ({ideal_dcg}) AS ndcg
        FROM $asked
        JOIN (
            SELECT query_id, count(*) AS relevant, count_if(gain = 2) AS played FROM $relevant GROUP BY query_id
        ) USING (query_id)
        LEFT JOIN (
            SELECT query_id, search_mode, count(*) AS found, min(rank) AS best_rank,
                   sum(gain / log2(rank + 1)) AS gained
            FROM (
                SELECT query_id, search_mode, title, min(rank) AS rank FROM $answers WHERE rank <= {cutoff} GROUP BY ALL
            ) JOIN $relevant USING (query_id, title)
            GROUP BY query_id, search_mode
        ) USING (query_id, search_mode)
        """,
        asked=requests,
        answers=results,
        relevant=judgments,
    )
