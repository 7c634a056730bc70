import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from reelsift.operators import merges
from reelsift.session import create_small_df
from tests.helpers import assert_same_rows, collect_tuples

KEY_STRATEGY = st.sampled_from([None, 0, 1, 2, 3])
VALUE_STRATEGY = st.none() | st.integers(0, 9)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(KEY_STRATEGY, st.tuples(VALUE_STRATEGY, VALUE_STRATEGY)),
    st.dictionaries(KEY_STRATEGY, VALUE_STRATEGY),
)
@example({None: (1, 2), 0: (3, 4), 1: (5, 6)}, {None: 7, 0: None, 2: 8})
def test_merges_match_dict_semantics(spark, existing, incoming):
    target_df = create_small_df(
        spark,
        "id int, signal int, other int",
        [(key, *row) for key, row in existing.items()],
    )
    source_df = create_small_df(spark, "id int, signal int", incoming.items())
    full_rows = {key: (value, None) for key, value in incoming.items()}
    updated_rows = {
        key: (value, existing[key][1])
        for key, value in incoming.items()
        if key in existing
    }
    for changes, expected in [
        (merges.upsert_rows(target_df, source_df, ["id"]), existing | full_rows),
        (
            merges.update_existing(target_df, source_df, ["id"], ["signal"]),
            existing | updated_rows,
        ),
        (merges.insert_missing(target_df, source_df, ["id"]), full_rows | existing),
        (
            merges.upsert(target_df, source_df, ["id"], ["signal"]),
            full_rows | existing | updated_rows,
        ),
    ]:
        merged_df = merges.apply_changes(target_df, changes, ["id"]).drop("outcome")
        assert_same_rows(
            collect_tuples(merged_df), [(key, *row) for key, row in expected.items()]
        )
