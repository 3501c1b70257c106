import pytest

from weighbridge.workspace import store, materialize_steps


def test_materialize_steps_deletes_intermediates_and_preserves_input(
    spark, store_folder
):
    def double_ids(df):
        stored_counts.append(len(store_folder.glob("*")))
        return store(df.selectExpr("2 * id AS id"))

    stored_counts = []
    input_df = store(spark.range(0, 3, 1, 1))
    result = materialize_steps(input_df, [double_ids] * 3)
    assert stored_counts == [1, 2, 2] and len(store_folder.glob("*")) == 2
    assert sorted(result.collect()) == [(0,), (8,), (16,)] and input_df.count() == 3
    assert materialize_steps(input_df, []) is input_df


def test_failed_step_input_remains_readable(spark):
    def failing_step(df):
        step_inputs.append(df)
        raise RuntimeError("stopped")

    step_inputs = []
    with pytest.raises(RuntimeError, match="stopped"):
        materialize_steps(
            spark.range(0, 3, 1, 1), [lambda df: df.filter("id > 0"), failing_step]
        )
    assert step_inputs[0].count() == 2
