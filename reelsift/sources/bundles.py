"""Bundles: rows that share most column values, packed into one Parquet row with arrays for the columns that vary.

Enrichment adds a row for the same movie to thousands of users. Encoding the title and genres in every row costs far
more than computing the rows, so they are packed together. Every user-movie pair is still stored, and reads explode
bundles back into flat rows.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

# Maximum rows per bundle. Spark's vectorized reader holds the arrays of 4,096 bundles in memory per batch.
ROWS_PER_BUNDLE = 256


@dataclass(frozen=True)
class BundleSpec:
    """Layout of a bundle.

    ``lists`` maps each array column to its type. ``values`` maps each unpacked column to the SQL expression for its
    value at array index ``_place``.

    The first array is never empty. It is null in flat rows, which can share a table with bundles.
    """

    lists: dict[str, str]
    values: dict[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.lists.items())

    @property
    def _first(self) -> str:
        return next(iter(self.lists))

    def used_in(self, df: DataFrame) -> bool:
        return self._first in df.columns

    def union(self, *dfs: DataFrame) -> DataFrame:
        """Union DataFrames of flat rows and bundles by name, filling missing columns with nulls."""
        combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        null_cols = [
            f"cast(NULL AS {dtype}) AS {name}"
            for name, dtype in self.lists.items()
            if name not in combined.columns
        ]
        return (
            combined.selectExpr("*", *null_cols) if self.used_in(combined) else combined
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into flat rows and bundles. The second result is ``None`` if it has no bundle columns."""
        if not self.used_in(df):
            return df, None
        return df.filter(f"{self._first} IS NULL").drop(*self.lists), df.filter(
            f"{self._first} IS NOT NULL"
        )

    def rows(self, df: DataFrame) -> DataFrame:
        """Explode bundles into flat rows, passing existing flat rows through."""
        if not self.used_in(df):
            return df
        select_exprs = (
            (
                f"if(_place IS NULL, {name}, {self.values[name]}) AS {name}"
                if name in self.values
                else f"`{name}`"
            )
            for name in df.columns
            if name not in self.lists
        )
        return df.selectExpr(
            "*", f"posexplode_outer({self._first}) AS (_place, _entry)"
        ).selectExpr(*select_exprs)


def _unversioned_value_sql(value: str) -> str:
    return f"struct(bigint(NULL) AS time, bigint(NULL) AS id, double({value}) AS value)"


# Unrated rows of the ratings index, bundled by movie.
MOVIE_BUNDLE_SPEC = BundleSpec(
    {"user_ids": "array<bigint>", "predicted_ratings": "array<double>"},
    {"user_id": "_entry", "predicted_rating": "get(predicted_ratings, _place)"},
)

# Initial signal rows without a rating, bundled by user.
USER_BUNDLE_SPEC = BundleSpec(
    {
        "movie_ids": "array<bigint>",
        "cluster_means": "array<double>",
        "predicted_ratings": "array<double>",
    },
    {
        "movie_id": "_entry",
        "rating": _unversioned_value_sql("NULL"),
        "cluster_mean": _unversioned_value_sql("get(cluster_means, _place)"),
        "predicted_rating": _unversioned_value_sql("get(predicted_ratings, _place)"),
    },
)
