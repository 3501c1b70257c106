import pytest
from pyspark.errors import PySparkException

from tests.support import assert_rows
from weighbridge.operators import cleaning, reshape
from weighbridge.operators.codebook import MAX_INLINE_LEVELS, Labels


def test_long_wide_round_trip_preserves_nulls(spark):
    wide = spark.createDataFrame(
        [(1, 9.0, 1.5, None), (2, 9.0, None, None)],
        "id int, W double, W1 double, w12 double",
    )
    long = reshape.to_long(wide, ["id"], "w", name_type="int")
    assert_rows(long, [(1, 1, 1.5), (1, 12, None), (2, 1, None), (2, 12, None)])
    assert_rows(
        reshape.to_wide(long, "name", "value", {1: "W1", 12: "w12"}),
        wide.drop("W").collect(),
    )


def test_to_wide_raises_on_duplicate_keys(spark):
    long = spark.createDataFrame(
        [(1, "a", 1), (1, "a", 2)], "id int, name string, value int"
    )
    with pytest.raises(PySparkException, match="several rows for one cell"):
        reshape.to_wide(long, "name", "value", {"a": "a"}).collect()


def test_unpivot_parses_compound_names_and_fills_missing_columns_with_null(spark):
    wide = spark.createDataFrame([(1, 2, 3, 4)], ["id", "pa", "pa_lwr", "pb"])
    unpivoted = reshape.unpivot_grouped_columns(wide, ["id"], "p", "g")
    assert unpivoted.columns == ["id", "g", "est", "lwr"]
    assert_rows(unpivoted, [(1, "a", 2, 3), (1, "b", 4, None)])


def test_select_by_pattern_and_union_by_name(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["DOEID", "brr", "x.BRRWT1"])
    assert reshape.select_matching(df, "DOEID|BRR").columns == ["DOEID", "x.BRRWT1"]
    unioned = reshape.union_with_source(
        {"a": df.select("DOEID", "brr"), "b": df.select("brr")}, "tag"
    )
    assert_rows(unioned, [(1, 2, "a"), (None, 2, "b")])


def test_cleaning(spark):
    schema = "id int, x int, s string, zx int"
    df = spark.createDataFrame(
        [(-1, -2, "-2", 0), (2, 0, None, 0), (3, 5, "a", None)], schema
    )
    cleaned = cleaning.negatives_to_null(
        cleaning.drop_imputed(df, ["x"]), exclude=["id"]
    )
    assert_rows(cleaned, [(-1, None, "-2"), (2, 0, None)])
    assert_rows(cleaning.count_nulls(cleaned), [("id", 2, 0), ("x", 2, 1), ("s", 2, 1)])


@pytest.mark.parametrize("padding", [0, MAX_INLINE_LEVELS])
def test_labels_match_below_and_above_inline_limit(spark, padding):
    lines = [
        "'01' = One",
        "1 = Again",
        "2 = one",
        "3 = A = B",
        *(f"{100 + i} = More" for i in range(padding)),
    ]
    codebook = spark.createDataFrame(
        [("X", "\r\n".join(lines)), ("Y", "4 = Other")], ["var_name", "format_codes"]
    )
    labels = Labels(codebook, ["x"])
    coded = spark.createDataFrame([(1,), (3,), (4,), (None,)], "x int")
    assert_rows(
        labels.apply(coded, {"x": "name"}),
        [(1, "One"), (3, "A = B"), (4, None), (None, None)],
    )
    assert labels.headings("x", [1, 2, 3, 4]) == [
        "One (1)",
        "one (2)",
        "A = B",
        "x (4)",
    ]
