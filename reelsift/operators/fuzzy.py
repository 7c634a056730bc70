"""An exact edit-distance similarity join between query terms and the vocabulary, implemented as an equi-join.

Two words within ``d`` edits share a string obtained by deleting at most ``d`` characters from each, and the deletion
positions determine the distance (Bocek et al., 2007). Long words have too many deletion variants, so they are split
into three segments separated by one character instead. No edit, including a transposition, can affect two segments,
so after two edits one segment is intact and shifted by at most two positions (Li et al., 2011). Only pairs that share
a segment need their distance computed. If a segment key is so hot that verifying its pairs would cost more, its words
fall back to deletion keys.

Equal keys have the same prefix (the ``stem`` column), and a word's many keys have only a few distinct prefixes. Large
joins therefore shuffle each word once per prefix and generate its keys in the task that joins them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from reelsift.functions.edit_distance import (
    MAX_EDITS,
    max_edits_for_word,
    deletion_distance,
    edit_similarity,
    osa_distance,
    delete_chars_at,
)
from reelsift.operators.ranking import top_n_per_group
from reelsift.operators.skew import tiled_join
from reelsift.session import is_broadcastable, materialize, sql, estimate_num_partitions

MAX_EXPANSIONS = 50

# Query terms up to this length are matched on deletion keys, longer ones on segment keys.
SHORT_TERM_LENGTH = 20

KEYS_PER_TASK = 1_000_000

PREFIX_LENGTH = 3
# Prefixes with more keys than this are skewed: their keys are generated before the shuffle and spread over all tasks.
MOST_KEYS_PER_STEM = 2_000_000

# Computing the distance for a pair of long words costs about as much as generating and joining this many keys.
KEYS_PER_PAIR = 8


def _generate_deletion_keys(words: DataFrame, word_col: str) -> DataFrame:
    """Explode each word into one row per deletion ``key``, with the positions ``<word_col>_i`` and ``<word_col>_j``."""
    max_edits = max_edits_for_word(word_col)
    return sql(
        f"""
        SELECT w.*, i AS {word_col}_i, j AS {word_col}_j, xxhash64({delete_chars_at(word_col, "i", "j")}) AS key
        FROM $words w
        LATERAL VIEW explode(sequence(0, if({max_edits} >= 1, length({word_col}), 0))) AS j
        LATERAL VIEW explode(sequence(0, if({max_edits} >= 2, greatest(j - 1, 0), 0))) AS i
        """,
        words=words,
    )


def _generate_prefixes(words: DataFrame, word_col: str) -> DataFrame:
    """Explode each word into one row per set of deletions in its prefix (``stem``).

    ``spare`` is the number of deletions still available for the rest of the word.
    """
    max_edits = max_edits_for_word(word_col)
    return sql(
        f"""
        SELECT w.*, i AS early_i, j AS early_j, left({delete_chars_at(word_col, "i", "j")}, {PREFIX_LENGTH}) AS stem,
               {max_edits} - int(i > 0) - int(j > 0) AS spare
        FROM $words w
        LATERAL VIEW explode(sequence(0, if({max_edits} >= 1, least(length({word_col}), {PREFIX_LENGTH + 1}), 0))) AS j
        LATERAL VIEW explode(sequence(0, if({max_edits} >= 2, greatest(j - 1, 0), 0))) AS i
        WHERE j <= {PREFIX_LENGTH} OR i > 0
        """,
        words=words,
    )


def _deletion_keys_for_prefixes(stems: DataFrame, word_col: str) -> DataFrame:
    """Generate the subset of ``_generate_deletion_keys`` whose variants start with the given prefixes."""
    prefix_end = f"({PREFIX_LENGTH} + int(early_j > 0))"
    return sql(
        f"""
        SELECT *, xxhash64({delete_chars_at(word_col, f"{word_col}_i", f"{word_col}_j")}) AS key
        FROM (
            SELECT s.* EXCEPT (early_i, early_j, stem, spare),
                   CASE WHEN j = 0 THEN early_i WHEN i = 0 THEN early_j ELSE {prefix_end} + i END AS {word_col}_i,
                   if(j = 0, early_j, {prefix_end} + j) AS {word_col}_j
            FROM $stems s
            LATERAL VIEW explode(sequence(0, if(spare >= 1, greatest(length({word_col}) - {prefix_end}, 0), 0))) AS j
            LATERAL VIEW explode(sequence(0, if(spare >= 2, greatest(j - 1, 0), 0))) AS i
        )
        """,
        stems=stems,
    )


def _generate_segment_keys(words: DataFrame, word_col: str, slack: int) -> DataFrame:
    """Explode each word into one row per segment key, with null deletion positions.

    Keys are generated for every word length within ``slack`` of the actual one, with each segment shifted by up to
    ``slack`` positions.
    """
    segment_length = f"int((cut_length - {MAX_EDITS}) DIV {MAX_EDITS + 1})"
    segment_expr = f"substr({word_col}, greatest(1 + piece * ({segment_length} + 1) + shift, 1), {segment_length})"
    return sql(
        f"""
        SELECT w.*, int(NULL) AS {word_col}_i, int(NULL) AS {word_col}_j, xxhash64(cut_length, piece, {segment_expr}) AS key
        FROM $words w
        LATERAL VIEW explode(sequence(length({word_col}) - {slack}, length({word_col}) + {slack})) AS cut_length
        LATERAL VIEW explode(sequence(0, {MAX_EDITS})) AS piece
        LATERAL VIEW explode(sequence(-{slack}, {slack})) AS shift
        """,
        words=words,
    )


@dataclass(frozen=True)
class _Side:
    """One side of the join: the words matched on deletion keys, and the segment keys (``pieces``) of its long words."""

    word: str
    by_deletions: DataFrame
    pieces: DataFrame

    @classmethod
    def of(cls, words: DataFrame, word_col: str, reach: int, slack: int) -> "_Side":
        """Split words into short and long. Those within ``reach`` of the length threshold are included in both."""
        long_words = words.filter(f"length({word_col}) > {SHORT_TERM_LENGTH - reach}")
        return cls(
            word_col,
            words.filter(f"length({word_col}) <= {SHORT_TERM_LENGTH + reach}"),
            _generate_segment_keys(long_words, word_col, slack),
        )

    @classmethod
    def of_queries(cls, words: DataFrame) -> "_Side":
        return cls.of(words, "query_term", reach=0, slack=MAX_EDITS)

    @classmethod
    def of_terms(cls, words: DataFrame) -> "_Side":
        return cls.of(words, "term", reach=MAX_EDITS, slack=0)

    def avoiding(self, hot_keys: DataFrame) -> "_Side":
        """Drop the hot segment keys and fall back to deletion keys for the words that have them."""
        fallback_words = self.pieces.join(hot_keys, "key", "left_semi").select(
            self.by_deletions.columns
        )
        remaining_segments = self.pieces.join(hot_keys, "key", "left_anti")
        return _Side(
            self.word,
            self.by_deletions.union(fallback_words).distinct(),
            remaining_segments,
        )

    def deletions(self, num_partitions: int | None = None) -> DataFrame:
        return _generate_deletion_keys(
            (
                self.by_deletions.repartition(num_partitions)
                if num_partitions
                else self.by_deletions
            ),
            self.word,
        )


def _collect_join_stats(queries: _Side, terms: _Side) -> Row:
    """Estimate key counts for sizing the join, since Spark cannot predict the roughly 50x fan-out from words to keys."""
    (stats,) = sql(
        """
        SELECT coalesce(sum(keys), 0) AS keys, coalesce(sum(keys * asked), 0) AS query_keys,
               coalesce(sum(keys * asked * octet_length(word)), 0) AS query_bytes,
               least(count_if(piece AND asked = 1), count_if(piece AND asked = 0)) AS fewer_pieces
        FROM (
            SELECT *, if(piece, 1, 1 + length(word) * (length(word) + 1L) DIV 2) AS keys
            FROM (
                SELECT 1 AS asked, false AS piece, query_term AS word FROM $queries
                UNION ALL SELECT 1, true, query_term FROM $query_pieces
                UNION ALL SELECT 0, false, term FROM $terms
                UNION ALL SELECT 0, true, term FROM $term_pieces
            )
        )
        """,
        queries=queries.by_deletions,
        query_pieces=queries.pieces,
        terms=terms.by_deletions,
        term_pieces=terms.pieces,
    ).collect()
    return stats


def _find_hot_segment_keys(queries: _Side, terms: _Side) -> DataFrame:
    """Find the segment keys for which verifying all pairs costs more than using deletion keys for all their words."""
    return sql(
        f"""
        SELECT key
        FROM (SELECT key, count(*) AS asked FROM $queries GROUP BY key)
        JOIN (SELECT key, count(*) AS known, double(max(length(term))) AS n FROM $terms GROUP BY key) USING (key)
        WHERE {KEYS_PER_PAIR}D * asked * known > (asked + known) * n * n / 2
        """,
        queries=queries.pieces,
        terms=terms.pieces,
    )


def _join_on_deletion_keys(
    queries: _Side, terms: _Side, num_partitions: int
) -> DataFrame:
    """Join on deletion keys when both sides are too large to broadcast."""
    prefixes = {
        side.word: _generate_prefixes(
            side.by_deletions.repartition(num_partitions), side.word
        )
        for side in (terms, queries)
    }
    term_prefixes, query_prefixes = (
        df.selectExpr("stem", "spare", f"length({word_col}) AS n")
        for word_col, df in prefixes.items()
    )
    key_counts = term_prefixes.union(query_prefixes).selectExpr(
        "stem", "power(n, spare) / factorial(spare) AS keys"
    )
    hot_prefixes = sql(
        f"SELECT stem FROM $sizes GROUP BY stem HAVING sum(keys) > {MOST_KEYS_PER_STEM}",
        sizes=key_counts,
    )
    hot_prefixes = materialize(hot_prefixes)

    def partition_by_prefix(word_col: str) -> DataFrame:
        df = prefixes[word_col].join(
            hot_prefixes.hint("broadcast"), "stem", "left_anti"
        )
        with_task = df.selectExpr(
            "*", f"int(pmod(xxhash64(stem), {num_partitions})) AS task"
        )
        return _deletion_keys_for_prefixes(
            with_task.repartitionById(num_partitions, "task"), word_col
        )

    def partition_by_key(word_col: str) -> DataFrame:
        df = prefixes[word_col].join(
            hot_prefixes.hint("broadcast"), "stem", "left_semi"
        )
        return _deletion_keys_for_prefixes(df, word_col).repartition(
            num_partitions, "key"
        )

    pairs = (
        partition_by_prefix(terms.word)
        .join(partition_by_prefix(queries.word).hint("shuffle_hash"), ["task", "key"])
        .drop("task")
    )
    if hot_prefixes.isEmpty():
        return pairs
    return pairs.unionByName(
        partition_by_key(terms.word).join(
            partition_by_key(queries.word).hint("shuffle_hash"), "key"
        )
    )


def _find_candidate_pairs(query_terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    distinct_query_terms = materialize(query_terms.selectExpr("query_term").distinct())
    queries = _Side.of_queries(distinct_query_terms)
    terms = _Side.of_terms(materialize(vocabulary))
    stats = _collect_join_stats(queries, terms)
    if KEYS_PER_PAIR * stats.fewer_pieces > (SHORT_TERM_LENGTH - MAX_EDITS) ** 2 / 2:
        hot_keys = materialize(_find_hot_segment_keys(queries, terms))
        if not hot_keys.isEmpty():
            queries = queries.avoiding(hot_keys)
            terms = terms.avoiding(hot_keys)
            stats = _collect_join_stats(queries, terms)
    num_partitions = estimate_num_partitions(
        distinct_query_terms.sparkSession, stats["keys"], KEYS_PER_TASK
    )
    if is_broadcastable(stats.query_keys, stats.query_bytes):
        query_keys = queries.deletions().unionByName(queries.pieces)
        return (
            terms.deletions(num_partitions)
            .unionByName(terms.pieces)
            .join(query_keys.hint("broadcast"), "key")
        )
    segment_pairs = tiled_join(
        terms.pieces, queries.pieces, "key", "term", "query_term"
    )
    return _join_on_deletion_keys(queries, terms, num_partitions).unionByName(
        segment_pairs
    )


def find_fuzzy_matches(query_terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join each distinct ``query_term`` to every vocabulary row whose ``term`` is within its maximum edit distance.

    Adds ``distance`` and ``similarity``. The vocabulary must have one row per term.
    """
    max_edits = max_edits_for_word("query_term")
    deletion_distance_expr = deletion_distance(
        *(
            (word_col, f"{word_col}_i", f"{word_col}_j")
            for word_col in ("query_term", "term")
        )
    )
    return sql(
        f"""
        SELECT * EXCEPT (edits), {edit_similarity("distance", "query_term", "term")} AS similarity
        FROM (
            SELECT query_term, {", ".join(vocabulary.columns)}, min(edits) AS edits
            FROM $pairs LATERAL VIEW explode(array({deletion_distance_expr})) AS edits
            WHERE edits IS NULL OR edits <= {max_edits}
            GROUP BY ALL
        )
        LATERAL VIEW explode(array(coalesce(edits, {osa_distance("query_term", "term")}))) AS distance
        WHERE distance <= {max_edits}
        """,
        pairs=_find_candidate_pairs(query_terms, vocabulary),
    )


def expand_terms(
    query_terms: DataFrame, vocabulary: DataFrame, max_expansions: int = MAX_EXPANSIONS
) -> DataFrame:
    """Return the top ``max_expansions`` fuzzy matches of each query term by similarity, with their ``rank``."""
    return top_n_per_group(
        find_fuzzy_matches(query_terms, vocabulary),
        "query_term",
        "similarity DESC, term",
        max_expansions,
    )


def build_spelling_keys(
    vocabulary: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Build the (``key``, ``term``) index. Any matching query term gets one of these keys from ``build_lookup_keys``."""
    terms = _Side.of_terms(vocabulary.select("term"))
    return (
        terms.deletions(num_partitions).unionByName(terms.pieces).select("key", "term")
    )


def build_lookup_keys(query_terms: DataFrame) -> DataFrame:
    """Return every ``key`` under which ``build_spelling_keys`` may index a fuzzy match of any ``query_term``."""
    queries = _Side.of_queries(query_terms.select("query_term").distinct())
    return queries.deletions().unionByName(queries.pieces).select("key")
