"""Nearest-neighbour search for similar users and movies."""

from pyspark.sql import DataFrame

from reelsift.functions.values import rounded_sort_key
from reelsift.functions.vectors import l2_normalize
from reelsift.operators.ranking import top_n_per_group
from reelsift.operators.vector_search import approximate_nearest
from reelsift.session import materialize, sql


def find_nearest_neighbors(df: DataFrame, k: int = 10, seed: int = 0) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each row, excluding itself, with their ``distance``.

    ``df`` must be materialised and have ``id`` and ``vector`` columns. Duplicate vectors are queried once, and only
    ``k + 1`` of them are kept as candidates, so a large group of duplicates costs no more than a small one.
    """
    # The hash only speeds up sorting; equality is still determined by the vector itself.
    candidates = materialize(
        top_n_per_group(df, "xxhash64(vector), vector", "id", k + 1)
    )
    queries = candidates.filter("rank = 1").selectExpr("id AS query_id", "vector")
    neighbors = sql(
        """
        SELECT id, item_id AS neighbor_id, abs(score) AS distance
        FROM $rows JOIN $queries USING (vector) JOIN $best USING (query_id)
        WHERE id != item_id
        """,
        rows=df,
        queries=queries,
        best=approximate_nearest(
            queries, candidates.selectExpr("id AS item_id", "vector"), k + 1, seed
        ),
    )
    return top_n_per_group(
        neighbors, "id", f"{rounded_sort_key('distance')}, neighbor_id", k
    )


def find_similar_movies(features: DataFrame, k: int = 10, seed: int = 0) -> DataFrame:
    """Return each movie's ``features`` with arrays of its approximate top ``k`` neighbours by cosine similarity."""
    unit_vectors = features.filter("exists(features, entry -> entry != 0)").selectExpr(
        "movie_id AS id", f"{l2_normalize('features')} AS vector"
    )
    return sql(
        f"""
        SELECT movie_id, features, coalesce(page.neighbor_id, array()) AS neighbor_ids,
               coalesce(page.cosine, array()) AS similarities
        FROM $features
        LEFT JOIN (
            SELECT id, sort_array(collect_list(struct(-{rounded_sort_key("cosine")}, neighbor_id, cosine))) AS page
            FROM (SELECT id, neighbor_id, 1 - distance * distance / 2 AS cosine FROM $near) GROUP BY id
        ) ON movie_id = id
        """,
        features=features,
        near=find_nearest_neighbors(materialize(unit_vectors), k, seed),
    )
