"""Inverted index over movie titles, made up of three tables: postings, vocabulary and corpus totals."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelsift.functions.relevance import inverse_document_frequency, bm25_term_weight
from reelsift.functions.text import tokenize
from reelsift.operators.ranking import top_n_per_group
from reelsift.session import materialize, sql


def build_movie_documents(catalog: DataFrame) -> DataFrame:
    """Convert the catalogue to documents for indexing."""
    return catalog.selectExpr("movie_id AS doc_id", "title")


def top_k_documents_per_title(catalog: DataFrame, k: int) -> DataFrame:
    """Return the first ``k`` documents per title. Identical titles always tie, so no others can reach the top ``k``.

    To preserve term statistics, ``copies`` is the title's movie count on its first document and zero on the rest.
    """
    return sql(
        """
        SELECT movie_id AS doc_id, title, if(rank = 1, coalesce(movies, 1), 0) AS copies
        FROM $leading
        LEFT JOIN (SELECT title, count(*) AS movies FROM $catalog GROUP BY title HAVING count(*) > 1) USING (title)
        """,
        leading=top_n_per_group(catalog, "title", "movie_id", k),
        catalog=catalog,
    )


def postings(documents: DataFrame) -> DataFrame:
    """Return one row per document and distinct ``term``, with term frequency ``tf`` and document length ``dl``.

    Documents must have a ``doc_id`` and a ``title``; any other columns are passed through.
    """
    passthrough_cols = ", ".join(name for name in documents.columns if name != "title")
    return sql(
        f"""
        SELECT term, {passthrough_cols}, count(*) AS tf, dl
        FROM (
            SELECT {passthrough_cols}, tokens, bigint(size(tokens)) AS dl
            FROM (SELECT {passthrough_cols}, {tokenize("title")} AS tokens FROM $documents)
        )
        LATERAL VIEW explode(tokens) AS term
        GROUP BY ALL
        """,
        documents=documents,
    )


def vocabulary(postings_df: DataFrame, doc_weight: str = "1") -> DataFrame:
    """Compute each term's document frequency ``df``, total frequency ``total_tf`` and posting ``list_length``.

    Each document counts ``doc_weight`` times towards the frequencies.
    """
    return sql(
        f"""
        SELECT term, sum({doc_weight}) AS df, sum({doc_weight} * tf) AS total_tf, count(*) AS list_length
        FROM $postings GROUP BY term
        """,
        postings=postings_df,
    )


def corpus_count_aggregates(doc_weight: str = "1") -> tuple[str, str]:
    """Return SQL aggregates over postings for the number of non-empty documents and the total token count.

    ``tf / dl`` sums to one per document, so documents can be counted without shuffling them.
    """
    return (
        f"coalesce(bigint(rint(sum({doc_weight} * tf / dl))), 0)",
        f"coalesce(sum({doc_weight} * tf), 0)",
    )


@dataclass(frozen=True)
class TextIndex:
    """A searchable inverted index. Without ``postings`` it can only be used to weight query terms."""

    postings: DataFrame | None
    vocabulary: DataFrame
    doc_count: int
    avgdl: float

    @classmethod
    def build(cls, documents: DataFrame, doc_weight: str = "1") -> "TextIndex":
        """Index documents. ``doc_weight`` names a column holding the number of rows each document represents."""
        return cls.of_postings(materialize(postings(documents)), doc_weight)

    @classmethod
    def of_postings(cls, postings_df: DataFrame, doc_weight: str = "1") -> "TextIndex":
        return cls.of_totals(
            postings_df,
            vocabulary(postings_df, doc_weight),
            *postings_df.selectExpr(*corpus_count_aggregates(doc_weight)).first(),
        )

    @classmethod
    def of_totals(
        cls,
        postings_df: DataFrame | None,
        vocabulary_df: DataFrame,
        doc_count: int,
        token_count: int,
    ) -> "TextIndex":
        return cls(
            postings_df,
            vocabulary_df,
            doc_count,
            token_count / doc_count if doc_count else 1.0,
        )

    def impacts(self) -> DataFrame:
        """Return the postings with their BM25 ``impact``, the query-independent part of the score."""
        return self.postings.selectExpr(
            "*", f"{bm25_term_weight('tf', 'dl', self.avgdl)} AS impact"
        )

    def statistics(self) -> DataFrame:
        """Return each term's frequencies and ``idf``, along with the corpus totals."""
        return self.vocabulary.selectExpr(
            "term",
            "df",
            "total_tf",
            f"{self.doc_count}L AS doc_count",
            f"{self.avgdl!r}D AS avgdl",
            f"{inverse_document_frequency('df', self.doc_count)} AS idf",
        )
