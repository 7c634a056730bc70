import numpy as np

from reelsift import session
from reelsift.operators.factorization import Factorization
from reelsift.operators.models import RANKER_OBJECTIVE
from tests.helpers import count_shuffled_rows, collect_tuples


def test_cells_in_same_task_share_column_vectors_without_changing_results(
    spark, monkeypatch, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(200_000).selectExpr(
        "id % 100 AS row_id", "id DIV 100 AS column_id", "1 AS value"
    )
    model = Factorization(
        session.materialize(df.filter("pmod(hash(row_id, column_id), 4) = 0")),
        RANKER_OBJECTIVE,
        4,
        0,
    )
    assert model.cells == 8

    def fit(num_cores):
        monkeypatch.setattr(session, "parallelism", lambda _: num_cores)
        shuffle_counts = []

        def save(trained_df, _):
            shuffle_counts.append(count_shuffled_rows(trained_df, "vector"))
            return session.materialize(trained_df)

        return shuffle_counts, np.array(
            [vector for *_, vector in sorted(collect_tuples(model.fit([1, 2], save)))]
        )

    (shuffle_counts, two_task_vectors), (_, eight_task_vectors) = fit(2), fit(8)
    # Vectors are initialized in each task, with no shuffle. Later, each column is joined once and sent to both tasks.
    assert shuffle_counts == [0, 100 + 3 * 2000]
    np.testing.assert_allclose(two_task_vectors, eight_task_vectors, atol=1e-7)
