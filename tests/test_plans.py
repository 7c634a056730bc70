"""Tests for the physical plan properties that the jobs rely on at scale."""

import pytest

from reelsift.operators import merges, models, ratings
from reelsift.operators.reports import ratings_by_title
from reelsift.plans import reports, search, taste
from tests.helpers import get_executed_plan


@pytest.fixture
def hot_ratings(spark):
    """Return skewed ratings: a third of the rows are for one movie, and another third are from one user."""
    return spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id AS line_no",
        "if(id % 3 = 1, 0, id) AS user_id",
        "if(id % 3 = 0, 7, id) AS movie_id",
        "double(id % 5) AS rating",
        "id AS rated_at",
    )


@pytest.fixture
def catalog(spark):
    return spark.range(70_000).selectExpr(
        "id AS movie_id", "string(id) AS title", "array('Drama') AS genres"
    )


def largest_partition_fraction(df):
    sizes = [
        size
        for _, size in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_prefilter_by_small_batch_avoids_shuffle(hot_ratings, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    filtered_df = merges.prefilter_by_keys(
        hot_ratings, hot_ratings.filter("line_no < 5"), ratings.PAIR_KEY
    )
    assert "hashpartitioning" not in get_executed_plan(filtered_df)
    # Line 7 has the same user and movie as line 0.
    assert sorted(row.line_no for row in filtered_df.collect()) == [0, 1, 2, 3, 4, 7]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_dir):
    plan = get_executed_plan(taste.user_genre_means(spark, tiny_dir))
    assert "struct<line_no:bigint,user_id:bigint,movie_id:bigint,rating:double>" in plan
    assert (
        "struct<movie_id:bigint,genres:string>" in plan and "IsNotNull(user_id)" in plan
    )


@pytest.mark.parametrize(
    "query",
    [search.expand_fuzzy_terms, reports.join_ratings_by_title, reports.audit_inputs],
)
def test_plans_use_equi_joins_and_no_python_udfs(spark, tiny_dir, query):
    plan = get_executed_plan(query(spark, tiny_dir))
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )
