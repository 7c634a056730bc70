from reelsift.operators import tiles
from reelsift.session import materialize
from tests.helpers import assert_same_rows, count_shuffled_rows, collect_tuples


def test_items_are_shuffled_once_per_task_not_per_slice(spark, monkeypatch):
    monkeypatch.setattr(tiles, "parallelism", lambda _: 2)
    vector_expr = "array(double(id)) AS vector"
    probes_df = materialize(
        spark.range(60).selectExpr(
            "id AS query_id", vector_expr, "explode(array(0, 1)) AS part"
        )
    )
    items_df = materialize(
        spark.range(20).selectExpr("id AS item_id", vector_expr, "int(id % 2) AS part")
    )
    scores_df = tiles.Tiles.of_parts(
        probes_df, items_df, [8, 3], None, tiles_per_task=6
    ).scores(1)
    # Partition 0's slices span both tasks, while partition 1's slices fit in a single task.
    assert count_shuffled_rows(scores_df, "item_id") == 2 * 10 + 10
    assert_same_rows(
        collect_tuples(scores_df),
        [(a, b, float(a * b), False) for a in range(60) for b in range(20)],
    )
