import csv
import io
import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from weighbridge.functions import numeric, parsing, stats, text


def evaluate(spark, data_type, values, expression):
    df = spark.createDataFrame(list(enumerate(values)), f"i int, x {data_type}")
    return [
        row[1]
        for row in sorted(df.select("i", expression).collect(), key=lambda row: row[0])
    ]


def test_strict_sum_propagates_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 1), ("b", None)], "g string, x int"
    )
    assert dict(df.groupBy("g").agg(numeric.strict_sum("x")).collect()) == {
        "a": 3,
        "b": None,
    }


def test_clipping_and_snapping_preserve_nulls(spark):
    values = [-0.5, 1e-12, 0.5, 2.0, None]
    clipped = numeric.clip_upper(
        numeric.clip_lower(numeric.snap_to_zero("x"), 0.0), 1.0
    )
    assert evaluate(spark, "double", values, clipped) == [0.0, 0.0, 0.5, 1.0, None]


def test_floor_div_is_exact_at_bigint_limits(spark):
    values = [-(2**63), -10_001, -10_000, -1, 0, 9_999, 2**63 - 1]
    assert evaluate(spark, "bigint", values, numeric.floor_div("x", 10_000)) == [
        value // 10_000 for value in values
    ]


def test_critical_values():
    assert stats.critical_value(0.95) == pytest.approx(1.959963984540054, abs=1e-14)
    assert stats.critical_value(0.90) == pytest.approx(1.6448536269514722, abs=1e-14)
    with pytest.raises(ValueError, match="confidence"):
        stats.critical_value(95)


@pytest.mark.parametrize(
    ("dof", "closed_form"),
    [
        (1, lambda x: math.erfc(math.sqrt(x / 2))),
        (2, lambda x: math.exp(-x / 2)),
        (4, lambda x: math.exp(-x / 2) * (1 + x / 2)),
    ],
)
def test_chi_squared_tail_matches_closed_forms(spark, dof, closed_form):
    values = [0.0, 1e-8, 0.5, 3.84, 40.0, 1e12]
    *tails, null_result = evaluate(
        spark, "double", [*values, None], stats.chi_squared_tail("x", F.lit(dof))
    )
    assert tails == pytest.approx(list(map(closed_form, values)), rel=1e-10, abs=0)
    assert null_result is None


def test_display_formatting(spark):
    estimates = spark.createDataFrame(
        [(0.4, -0.001, None)], "est double, lwr double, upr double"
    )
    assert estimates.select(text.format_interval(2)).first()[0] == "0.40 (-0.00, NA)"
    near_ties = [0.05, 0.15, 0.25, 0.35, 81.25, 18.75, -2.25, 12345.65]
    assert evaluate(spark, "double", near_ties, text.format_decimal("x", 1)) == [
        f"{x:4.1f}" for x in near_ties
    ]
    p_values = evaluate(
        spark, "double", [0.0009, 0.001, 0.0424, None], text.format_p_value("x")
    )
    assert p_values == ["p < 0.001", "p = 0.001", "p = 0.042", None]
    counts = evaluate(
        spark,
        "bigint",
        [0, 50, 1950],
        text.format_percent_count(F.col("x"), F.lit(2000), F.lit(1950)),
    )
    assert counts == [None, " 2.5 (   50)", "97.5 (1,950)"]
    assert evaluate(spark, "date", [date(2021, 3, 5)], text.format_long_date("x")) == [
        "March 05, 2021"
    ]


def test_label_returns_null_for_unmapped_codes(spark):
    gender = text.label("x", {1: "Male", 2: "Female"})
    assert evaluate(spark, "int", [0, 1, 3, None], gender) == [None, "Male", None, None]
    assert evaluate(spark, "int", [1], text.label("x", {})) == [None]


def test_number_parsing_is_stricter_than_cast(spark):
    invalid_values = [
        "",
        " 1",
        "1\n",
        "+1",
        "1.",
        ".5",
        "1e3",
        "NaN",
        "1d",
        "٣",
        "9" * 400,
        None,
    ]
    doubles = evaluate(
        spark,
        "string",
        ["-02.50", *invalid_values],
        parsing.parse_strict_number(F.col("x"), "double"),
    )
    assert doubles == [-2.5] + [None] * len(invalid_values)
    integers = evaluate(
        spark,
        "string",
        ["-2147483648", "2147483648", "1.0"],
        parsing.parse_strict_number(F.col("x"), "int"),
    )
    assert integers == [-(2**31), None, None]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_writer_output_round_trips(spark, quoting):
    rng = random.Random(quoting)
    records = [
        [
            "".join(rng.choices(alphabet, k=rng.randrange(5)))
            for _ in range(rng.randint(1, 6))
        ]
        for alphabet in ['a1 ,"é\\', "a1", 'a,"', '",'] * 500
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    fields = F.transform(parsing.split_csv_fields("x"), parsing.unquote)
    assert evaluate(spark, "string", buffer.getvalue().splitlines(), fields) == records


def test_split_csv_fields_returns_null_for_malformed_quoting(spark):
    # Synthetic malformed CSV lines.
    lines = [
        "",
        '"',
        '"a',
        'a"',
        'a"b"',
        '"a"b',
        ' "a"',
        '"a" ,b',
        '"a"","b"',
        '"""',
        '"a","b',
        '"a",b"',
    ]
    assert evaluate(spark, "string", lines, parsing.split_csv_fields("x")) == [
        None
    ] * len(lines)
