from reelsift.operators import retrieval
from reelsift.session import materialize
from tests.helpers import count_shuffled_rows, collect_tuples


def test_skip_plan_shuffles_term_weights_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    impacts_df = spark.range(100).selectExpr(
        "string(id % 2) AS term", "id AS doc_id", "1D + id AS impact"
    )
    query_terms_df = spark.range(50).selectExpr(
        "id AS text_id", "string(id % 2) AS term", "1D AS weight", "50L AS list_length"
    )
    weights = retrieval.TermWeights.of(query_terms_df)
    skip_plan = retrieval._build_skip_plan(
        weights, materialize(retrieval._compute_list_bounds(weights, impacts_df, 3))
    )
    assert count_shuffled_rows(skip_plan, "weight") == 50
