"""Export of the ratings index as keyed JSON documents, for loading into a search service."""

from pyspark.sql import DataFrame, SparkSession

from reelsift.functions.values import document_key

# Maps each field of an exported document to its source column in the index.
DOCUMENT_FIELD_MAPPING = {
    "movieId": "movie_id",
    "title": "title",
    "genres": "genres",
    "userId": "user_id",
    "rating": "rating",
    "timestamp": "rated_at",
    "median": "cluster_mean",
    "predicted_rating": "predicted_rating",
}

EXPORT_SCHEMA = "doc_id string, user_id bigint, movie_id bigint, document string"


def write_documents(index: DataFrame, path: str) -> None:
    """Write one JSON line per index row to a new directory. Null fields are omitted from the documents."""
    struct_args = ", ".join(
        f"'{field}', {column}" for field, column in DOCUMENT_FIELD_MAPPING.items()
    )
    index.selectExpr(
        f"{document_key('user_id', 'movie_id')} AS doc_id",
        "user_id",
        "movie_id",
        f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'true')) AS document",
    ).write.json(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read exported documents, failing on any malformed record."""
    return spark.read.schema(EXPORT_SCHEMA).option("mode", "FAILFAST").json(path)
