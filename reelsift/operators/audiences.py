"""Item-item collaborative filtering: find related movies by the overlap of their raters.

A user with ``n`` movies generates ``n`` squared pairs, so pairs are only enumerated for regular users. Heavy users,
such as shared accounts, are encoded as a per-movie bitmap that is intersected for those pairs. Pairs co-rated only
by heavy users need not be fully enumerated either: movies with the same bitmap and rater count have the same
similarity to any other movie, so one representative is queried for the whole group, and only the group's first few
movies can appear in a result. Pairs are ranked locally before they are shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelsift.operators.arrays import (
    top_k_indices_per_group,
    run_start_mask,
    expand_ranges,
    to_entries,
    to_matrix,
    to_values,
    iter_group_slices,
)
from reelsift.operators.ranking import top_n_per_group
from reelsift.operators.skew import tiled_join
from reelsift.session import materialize, parallelism, create_small_df, sql

# A single common rater may be a coincidence.
MIN_COMMON_RATERS = 2

# Users with more than HEAVY_FROM movies get a bit, heaviest first. Any beyond MOST_BITS are treated as regular users.
HEAVY_FROM = 500
MOST_BITS = 1024

# Approximate upper bound on the ratings in a tile, which covers two blocks of movies.
RATINGS_PER_TILE = 10_000_000
PAIR_BATCH_SIZE = 1 << 18

_SIMILARITY_ORDER = "floor(similarity * 1e6 + 0.5) DESC, related_id"
_RELATED_SCHEMA = pa.schema(
    {
        "movie_id": pa.int64(),
        "related_id": pa.int64(),
        "common_raters": pa.int64(),
        "similarity": pa.float64(),
    }
)


def _count_cooccurrences(
    queries: tuple, asked: tuple, num_movies: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of sorted (query, candidate) movie pairs with their number of common users.

    ``queries`` and ``asked`` (the candidates) are both ``(users, movies)`` arrays sorted by user.
    """
    (users, movies), (candidate_users, candidate_movies) = queries, asked
    lengths = np.bincount(candidate_users)
    order = np.argsort(movies)
    starts = np.cumsum(lengths) - lengths
    users = users[order]
    movies = movies[order]
    for batch in iter_group_slices(movies, lengths[users], PAIR_BATCH_SIZE):
        sizes = lengths[users[batch]]
        pair_keys = np.sort(
            np.repeat(movies[batch] * num_movies, sizes)
            + candidate_movies[expand_ranges(starts[users[batch]], sizes)]
        )
        run_starts = np.flatnonzero(run_start_mask(pair_keys))
        yield *np.divmod(pair_keys[run_starts], num_movies), np.diff(
            run_starts, append=len(pair_keys)
        )


def _top_k_in_tile(
    lists: pa.Table, movies: pa.Table, k: int, ordinary: bool
) -> Iterator[pa.RecordBatch]:
    movies = movies.sort_by("movie_id")
    ids, rater_counts, is_query = (
        to_values(movies[name]) for name in ("movie_id", "raters", "asks")
    )
    bitmap_words = to_matrix(movies["bits"]).view(np.uint64).T.copy()
    sides = [
        (users, np.searchsorted(ids, movie_ids))
        for users, movie_ids in map(
            to_entries,
            lists.select(["xs"] if lists["alone"][0].as_py() else ["xs", "ys"]),
        )
    ]
    for (users, movie_indices), candidates in zip(sides, reversed(sides)):
        for x, y, count in _count_cooccurrences(
            (users[is_query[movie_indices]], movie_indices[is_query[movie_indices]]),
            candidates,
            len(ids),
        ):
            common_raters = count * ordinary
            for word in bitmap_words:
                common_raters += np.bitwise_count(word[x] & word[y])
            is_valid = (common_raters >= MIN_COMMON_RATERS) & (
                (x != y) | (not ordinary)
            )
            x = x[is_valid]
            y = y[is_valid]
            common_raters = common_raters[is_valid]
            similarity = common_raters / np.sqrt(
                rater_counts[x].astype(float) * rater_counts[y]
            )
            top_k = top_k_indices_per_group(x, np.floor(similarity * 1e6 + 0.5), k)
            yield pa.record_batch(
                [ids[x[top_k]], ids[y[top_k]], common_raters[top_k], similarity[top_k]],
                schema=_RELATED_SCHEMA,
            )


def _find_top_k_pairs(
    ratings: DataFrame, movies: DataFrame, k: int, ordinary: bool
) -> DataFrame:
    """For each movie flagged with ``asks``, return the ``k`` most similar movies that share a user in ``ratings``.

    Common raters are counted from the bitmaps. If ``ordinary`` is true, shared users in ``ratings`` are added to the
    count; otherwise self-pairs are kept. Movies are hash-partitioned into blocks, and each tile receives every user's
    movies from two blocks, so it sees all common raters of its pairs and only emits the top ``k`` per movie.
    """
    spark = ratings.sparkSession
    ratings = materialize(ratings.select("user_id", "movie_id"))
    num_blocks = math.ceil(
        max(math.sqrt(2 * parallelism(spark)), 2 * ratings.count() / RATINGS_PER_TILE)
    )
    block_expr = f"int(pmod(xxhash64(movie_id), {num_blocks}))"
    num_tiles = num_blocks * (num_blocks + 1) // 2
    tile_expr = "int(greatest(i, j) * (greatest(i, j) + 1) DIV 2 + least(i, j)) AS tile"
    statement = f"SELECT user_id, {block_expr} AS block, collect_list(movie_id) AS movie_ids FROM $ratings GROUP BY ALL"
    user_blocks = materialize(sql(statement, ratings=ratings))
    block_pairs = tiled_join(
        user_blocks.toDF("user_id", "i", "xs"),
        user_blocks.toDF("user_id", "j", "ys"),
        "user_id",
        "i",
        "j",
    )
    lists = block_pairs.where("i <= j").selectExpr(
        tile_expr, "i = j AS alone", "xs", "if(i < j, ys, NULL) AS ys"
    )
    replicated_movies = movies.selectExpr(
        "*", f"{block_expr} AS i", f"explode(sequence(0, {num_blocks - 1})) AS j"
    )

    def process_tile(tile_lists: pa.Table, tile_movies: pa.Table) -> pa.Table:
        batches = (
            list(_top_k_in_tile(tile_lists, tile_movies, k, ordinary))
            if len(tile_lists)
            else []
        )
        return pa.Table.from_batches(batches, _RELATED_SCHEMA).combine_chunks()

    left, right = (
        df.repartitionById(num_tiles, "tile").groupBy("tile")
        for df in (
            lists,
            replicated_movies.selectExpr(
                tile_expr, "movie_id", "raters", "bits", "asks"
            ),
        )
    )
    candidates = left.cogroup(right).applyInArrow(
        process_tile, from_arrow_schema(_RELATED_SCHEMA)
    )
    return top_n_per_group(candidates, "movie_id", _SIMILARITY_ORDER, k)


def _top_k_via_regular_users(
    ratings: DataFrame, movies: DataFrame, k: int
) -> DataFrame:
    """Return each movie's top ``k`` neighbors among the movies that share at least one regular user with it."""
    eligible_ratings = ratings.join(movies, "movie_id", "left_semi")
    return _find_top_k_pairs(
        eligible_ratings, movies.selectExpr("*", "true AS asks"), k, ordinary=True
    )


def _top_k_via_heavy_users(ratings: DataFrame, movies: DataFrame, k: int) -> DataFrame:
    """Return each movie's top ``k`` neighbors, counting only heavy users as common raters.

    A qualifying pair shares at least two heavy users, so each movie's heaviest rater can be skipped when generating
    candidates.
    """
    representatives = top_n_per_group(
        movies.where("first_bit IS NOT NULL"), "bits, raters", "movie_id", k + 1
    )
    heavy_ratings = ratings.join(representatives, "movie_id").where("bit > first_bit")
    return sql(
        """
        SELECT m.movie_id, related_id, common_raters, similarity
        FROM $movies m JOIN (SELECT * FROM $best JOIN $movies USING (movie_id)) USING (bits, raters)
        WHERE m.movie_id != related_id
        """,
        best=_find_top_k_pairs(
            heavy_ratings,
            representatives.selectExpr("*", "rank = 1 AS asks"),
            k + 1,
            ordinary=False,
        ),
        movies=movies,
    )


def find_related_movies(positives: DataFrame, k: int = 10) -> DataFrame:
    """Return each movie's top ``k`` neighbors by cosine similarity of their raters.

    ``positives`` must be materialized and deduplicated.
    """
    heavy_user_counts = (
        positives.groupBy("user_id").count().where(f"count > {HEAVY_FROM}")
    )
    heavy_users = [
        user
        for user, _ in heavy_user_counts.orderBy(F.desc("count"), "user_id").take(
            MOST_BITS
        )
    ]
    user_bits = create_small_df(
        positives.sparkSession, "bit int, user_id bigint", enumerate(heavy_users)
    )
    ratings = positives.join(F.broadcast(user_bits), "user_id", "left")
    num_words = max(1, -(-len(heavy_users) // 64))
    bitmap_expr = ", ".join(
        f"bit_or(if(bit DIV 64 = {word}, shiftleft(1L, bit % 64), 0))"
        for word in range(num_words)
    )
    movies = materialize(
        sql(
            f"""
            SELECT movie_id, count(*) AS raters, array({bitmap_expr}) AS bits, min(bit) AS first_bit
            FROM $ratings WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) >= {MIN_COMMON_RATERS}
            """,
            ratings=ratings,
        )
    )
    top_k = _top_k_via_regular_users(ratings.where("bit IS NULL"), movies, k)
    if len(heavy_users) >= MIN_COMMON_RATERS:
        # If both passes find a pair, the regular-user pass has the full count, so deduplicate by taking the maximum.
        candidates = sql(
            """
            SELECT movie_id, related_id, max(common_raters) AS common_raters, max(similarity) AS similarity
            FROM (SELECT * EXCEPT (rank) FROM $ordinary UNION ALL SELECT * FROM $heavy) GROUP BY ALL
            """,
            ordinary=top_k,
            heavy=_top_k_via_heavy_users(ratings, movies, k),
        )
        top_k = top_n_per_group(candidates, "movie_id", _SIMILARITY_ORDER, k)
    return top_k.select("movie_id", "rank", "related_id", "common_raters", "similarity")
