"""Check jobs against values computed by hand or with simple loops, independently of their SQL."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.support import (
    add_parquet_file,
    assert_rows,
    read_csv_rows,
    connect_duckdb,
    latest,
)
from weighbridge import WideReplicates, survey_estimate
from weighbridge.plans import buildings, exams, homes, households
from weighbridge.sources import schemas

Z_95 = 1.959963984540054


def with_confidence_interval(est, se):
    return est, se, est - Z_95 * se, est + Z_95 * se


@pytest.fixture
def three_homes(tmp_path):
    """Write three homes with base weights (1, 1, 2) and replicate weights (2, 1, 1) and (1, 2, 1)."""
    responses = {
        "temp.home": [60, 64, 72],
        "has_pet": [True, False, True],
        "roof.kind": ["flat", "flat", "tiled"],
    }
    units = {
        "id": [1, 2, 3],
        "survey_year": pa.array([2015] * 3, pa.int32()),
        "w": [1.0, 1.0, 2.0],
        **responses,
    }
    replicates = {1: [2.0, 1.0, 1.0], 2: [1.0, 2.0, 1.0]}
    add_parquet_file(tmp_path, schemas.HOME_WAVES, pa.table(units))
    add_parquet_file(
        tmp_path,
        schemas.HOME_REPLICATES,
        [
            {"id": i, "survey_year": 2015, "repl": r, "w": w}
            for r in replicates
            for i, w in enumerate(replicates[r], 1)
        ],
    )
    wide_columns = {
        **units,
        **{f"W.rep{r}": weights for r, weights in replicates.items()},
        "w.report": ["a", "b", "c"],
    }
    add_parquet_file(tmp_path, schemas.TableSchema("own", {}), pa.table(wide_columns))
    return str(tmp_path)


def test_replicates_are_found_by_prefix_in_numeric_order(spark):
    units_df = spark.createDataFrame(
        [(1.0,) * 5], ["base.w", "base.w10", "BASE.W2", "base.wx", "a.b"]
    )
    design = WideReplicates.by_prefix(units_df, "base.w", weight="base.w")
    assert design.columns == ["BASE.W2", "base.w10"]
    assert survey_estimate(units_df, design, "a.b", size="base.wx").first().est == 1
    with pytest.raises(ValueError, match="followed by a number"):
        WideReplicates.by_prefix(units_df, "rep", weight="base.w")


@pytest.fixture
def two_buildings(tmp_path):
    """Write two buildings: always open (area 3, weight 1) and never open (area 1, weight 3). Replicate 1 swaps the weights."""
    common_fields = {"cendiv": 1, "pba": "02", "zsqft": 0, "zwkhrs": 0}
    rows = [
        {
            "pubid": i,
            **common_fields,
            "wkhrs": hours,
            "sqft": 4.0 - weight,
            "finalwt": weight,
        }
        | dict.fromkeys(schemas.BUILDING_REPLICATES, weight)
        | {"finalwt1": 4.0 - weight}
        for i, (hours, weight) in enumerate([(168.0, 1.0), (0.0, 3.0)])
    ]
    add_parquet_file(tmp_path, schemas.BUILDINGS, rows)
    return str(tmp_path)


def test_basis_gap(spark, two_buildings):
    # Utilization is 1/4 by building and 1/2 by area. In replicate 1 it is 3/4 and 9/10, so the gap is 1/10 smaller.
    gap_df = buildings.building_basis_gap(spark, two_buildings)
    assert_rows(
        gap_df.select("pba", "diff", "se", "lwr", "upr"),
        [(2, *with_confidence_interval(0.25, 2 * 0.1 / math.sqrt(197)))],
    )


def test_cell_reliability(spark, two_buildings):
    se = 2 * 0.5 / math.sqrt(197)
    cell = buildings.building_use_reliability(spark, two_buildings).first()
    assert sorted(value for value in cell if isinstance(value, float)) == pytest.approx(
        [se, 0.25, se / 0.25, 16 / 10]
    )
    assert (cell.n, cell[-1]) == (2, False)


def test_standardized_differences(spark, tmp_path):
    respondents = [(10, 2, None), (30, 2, 5), (40, 1, 4), (60, 2, 4)]
    columns = ("ridageyr", "riagendr", "dmdeduc2")
    rows = [
        {"seqn": i, "ridstatr": 2, **dict(zip(columns, respondent))}
        for i, respondent in enumerate(respondents)
    ]
    add_parquet_file(tmp_path, schemas.RESPONDENTS, rows)
    add_parquet_file(
        tmp_path,
        schemas.DENTAL_EXAMS,
        [{"seqn": i, "ohddests": status} for i, status in enumerate([1, 1, 3])],
    )
    # Age has variance 100 in both groups; each indicator has variance 1/4 in one group and 0 in the other.
    sqrt2 = math.sqrt(2)
    expected = {
        "age": (20, 50, -3),
        "under_20": (0.5, 0, sqrt2),
        "female": (1, 0.5, sqrt2),
        "college": (0.5, 1, -sqrt2),
    }
    actual_df = exams.exam_standardized_differences(spark, str(tmp_path))
    assert_rows(
        actual_df,
        [(name, 2, 2, *map(float, stats)) for name, stats in expected.items()],
    )


def test_file_estimates_use_per_file_replicate_weights(spark, tmp_path):
    files = {
        "a": [
            "HEATHOME,NWEIGHT,REGIONC,TEMPHOME,BRRWT7,BRRWT7,BRRWT02,BRRWTX,BRRWT3",
            '1,1,2,"60",3,9,1,9,0',
            "1.0,3,02,72,1,9,NA,9,-1",
            "1,1,2,-2,1,1,1,1,1",
            "0,1,2,50,1,1,1,1,1",
            "1,0,2,50,1,1,1,1,1",
        ],
        "b": ["TEMPNITE,NWEIGHT,HEATHOME,REGIONC", "65.5,2,1,9"],
    }
    lines = [
        {"file_name": f, "line_no": i, "line_text": text}
        for f in files
        for i, text in enumerate(files[f], 1)
    ]
    add_parquet_file(tmp_path, schemas.HOUSEHOLD_LINES, lines)
    # The full-sample mean is 69; the two replicates with positive weights give 63 and 60.
    expected = [
        (
            "a",
            2,
            "TEMPHOME",
            2,
            2,
            *with_confidence_interval(69.0, 2 * math.sqrt((36 + 81) / 2)),
        ),
        ("b", None, "TEMPNITE", 1, 0, 65.5, None, None, None),
    ]
    assert_rows(
        households.household_file_estimates(spark, str(tmp_path), tmp_path / "out"),
        expected,
    )
    assert_rows(
        spark.read.parquet(str(latest(spark, tmp_path / "out", "file_estimates"))),
        expected,
    )
    overrides = {
        "measured": ["TEMPHOME"],
        "by": [],
        "weight": "BRRWT7",
        "replicate_prefix": "BRRWT0",
    }
    actual_df = households.household_file_estimates(spark, str(tmp_path), **overrides)
    # This weight column also includes the last line: the mean is 302/5, and the only replicate gives 55.
    assert_rows(
        actual_df, [("a", "TEMPHOME", 3, 1, *with_confidence_interval(60.4, 10.8))]
    )


def test_weighted_balance_table(spark, tmp_path):
    rows = [
        {"doeid": i, "regionc": 1, "uatyp": rurality, "internet": i, "nweight": 1.0}
        | dict.fromkeys(schemas.HOUSEHOLD_REPLICATES, weight)
        for i, (rurality, weight) in enumerate([("R", 1.0), ("U", 3.0)])
    ]
    add_parquet_file(tmp_path, schemas.HOUSEHOLDS, rows)
    # Deviations are 1/4 in the full sample and 3/16 in every replicate, so each has variance 1/64 and the statistic is 4.
    expected_stats = (1, 4.0, math.erfc(math.sqrt(2)))
    titles = {"uatyp": "Where", "regionc": "Region"}
    actual_df = households.household_weighted_balance(
        spark, str(tmp_path), tmp_path / "out", titles
    )
    expected = [
        ("Where", "R", 1, 0.5, 0.0, *expected_stats),
        ("Where", "U", 1, 0.5, 1.0, *expected_stats),
    ]
    assert_rows(actual_df, [*expected, ("Region", "1", 2, 1.0, 0.5, 0, None, None)])
    assert read_csv_rows(latest(spark, tmp_path / "out", "weighted_balance"))[1:] == [
        ["Where", "R", "1", "50.0", " 0.0", "p = 0.046"],
        ["", "U", "1", "50.0", "100.0", ""],
        ["Region", "1", "2", "100.0", "50.0", "NA"],
    ]


@pytest.mark.parametrize("tables", ["data", "awkward_data"])
def test_small_area_estimates_match_bisection_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = "SELECT division, p_intdiff, p_intdiff_upr - p_intdiff_lwr AS width FROM internet_summary"
    direct_estimates = (
        connect_duckdb(data_dir)
        .execute(f"{sql} WHERE width > 0 AND p_intdiff NOTNULL")
        .fetchall()
    )
    divisions, y, ci_width = map(np.array, zip(*direct_estimates))
    sampling_var = (ci_width / (2 * Z_95)) ** 2
    low = 0.0
    high = 10.0
    for _ in range(100):
        between_var = (low + high) / 2
        pooled = np.average(y, weights=1 / (sampling_var + between_var))
        low, high = (
            (low, between_var)
            if np.sum((y - pooled) ** 2 / (sampling_var + between_var)) <= len(y) - 1
            else (between_var, high)
        )
    direct_weights = between_var / (between_var + sampling_var)
    usable = {
        name: (True, pooled, between_var, w, pooled + w * (x - pooled))
        for name, w, x in zip(divisions, direct_weights, y)
    }
    all_divisions = [
        name for name, _, _ in connect_duckdb(data_dir).execute(sql).fetchall()
    ]
    expected = [
        (name, *usable.get(name, (False, pooled, between_var, 0.0, pooled)))
        for name in all_divisions
    ]
    assert_rows(households.internet_gap_small_area(spark, data_dir), expected)


def test_homogeneous_areas_are_fully_pooled_and_single_area_is_not_pooled(
    spark, tmp_path
):
    def make_area_row(name, gap):
        return {
            "division": name,
            "p_intdiff": gap,
            "p_intdiff_lwr": -1.0,
            "p_intdiff_upr": 1.0,
        }

    add_parquet_file(
        tmp_path,
        schemas.INTERNET_SUMMARY,
        [make_area_row("a", 0.1), make_area_row("withheld", None)],
    )
    actual_df = households.internet_gap_small_area(spark, str(tmp_path))
    assert_rows(actual_df, [("a", True, *[None] * 4), ("withheld", False, *[None] * 4)])
    add_parquet_file(tmp_path, schemas.INTERNET_SUMMARY, [make_area_row("b", 0.3)])
    actual_df = households.internet_gap_small_area(spark, str(tmp_path))
    assert_rows(actual_df.drop("division", "usable"), [(0.2, 0.0, 0.0, 0.2)] * 3)
