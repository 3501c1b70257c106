"""Tests for job outputs, rerun behaviour and input validation."""

import csv
import os
import shutil
from datetime import datetime

import pytest
from pyspark.errors import ParseException
from pyspark.sql import DataFrameWriter

from tests.awkward import RAW_CSV_FILES, generate_edge_case_rows
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_rows,
    read_csv_rows,
    connect_duckdb,
    latest,
    fail_before_commit,
)
from weighbridge.plans import batting, buildings, exams, homes, households
from weighbridge.sources.schemas import BUILDINGS, HOUSEHOLD_LINES


def test_use_report_writes_estimates_tables_and_run_date(spark, data, tmp_path):
    report_df = buildings.building_use_report(spark, data, tmp_path)
    output_dir = latest(spark, tmp_path, "building_use_report")
    assert_rows(spark.read.parquet(str(output_dir / "estimates")), report_df.collect())
    datetime.strptime(
        next(output_dir.glob("run_date/*.txt")).read_text().strip(), "%B %d, %Y"
    )

    divisions = dict(report_df.select("cendiv", "division").collect())
    table = sorted(buildings.building_use_table(spark, data, tmp_path).collect())
    for basis in ("building", "area"):
        expected = [["pba", "activity", *(divisions[code] for code in range(1, 10))]]
        expected += [
            [str(cell or "NA") for cell in row[1:]]
            for row in table
            if row.basis == basis
        ]
        assert read_csv_rows(output_dir / "tables" / f"basis={basis}") == expected
        assert (
            read_csv_rows(
                latest(spark, tmp_path, "building_use_table") / f"basis={basis}"
            )
            == expected
        )


@pytest.mark.parametrize(
    "column, faulty", [("sqft", 0), ("finalwt113", 0), ("finalwt113", 1)]
)
def test_use_report_error_identifies_missing_column_and_file(
    spark, tmp_path, column, faulty
):
    incomplete_schema = BUILDINGS.only(
        *(name for name in BUILDINGS.columns if name != column)
    )
    for part in (0, 1):
        add_parquet_file(
            tmp_path,
            incomplete_schema if part == faulty else BUILDINGS,
            [{"pubid": part}],
        )
    with pytest.raises(
        ValueError, match=f"part-00{faulty}.parquet lacks column.* {column}$"
    ):
        buildings.building_use_report(spark, str(tmp_path))


def test_use_report_supports_csv_input(spark, small_data, tmp_path):
    for name in ("buildings", "codebook"):
        cursor = connect_duckdb(small_data).execute(f"FROM {name}")
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(
                [
                    [column[0].upper() for column in cursor.description],
                    *cursor.fetchall(),
                ]
            )
    assert_matches_sql(
        buildings.building_use_report(spark, str(tmp_path)),
        buildings.building_use_report,
        small_data,
    )


def test_hours_report_writes_four_estimate_and_four_display_tables(
    spark, data, tmp_path
):
    report_rows = (
        buildings.building_hours_report(spark, data, tmp_path)
        .filter("cendiv = 1 AND pba = 2")
        .collect()
    )
    output_dir = latest(spark, tmp_path, "building_hours_report")
    for basis in ("building", "area"):
        for measure in ("mean", "share"):
            estimates_df = spark.read.parquet(
                str(output_dir / "estimates" / f"basis={basis}" / f"measure={measure}")
            )
            assert {"division", "activity", "hours_class", "est"} <= set(
                estimates_df.columns
            )
    for row in report_rows:
        header, first_row, *_ = read_csv_rows(
            output_dir / f"{row.measure}_tables" / f"basis={row.basis}"
        )
        if row.measure == "mean":
            assert (len(header), first_row[2]) == (
                11,
                f"{row.est:4.1f} ({row.lwr:4.1f}, {row.upr:4.1f})",
            )
        else:
            assert header[:5] == ["cendiv", "division", "pba", "activity", "Never open"]


def test_class_table_is_written_with_labels_in_code_order(
    spark, awkward_data, tmp_path
):
    table = buildings.building_hours_class_table(
        spark, awkward_data, tmp_path
    ).collect()
    header, *rows = read_csv_rows(latest(spark, tmp_path, "building_hours_class_table"))
    table.sort(key=lambda row: (row.cendiv is None, row.cendiv, row.pba))
    assert [[row[0], row[2], *row[4:]] for row in rows] == [
        [str(cell or "NA") for cell in row] for row in table
    ]
    assert rows[0][:4] == ["1", "North", "2", "Bakers"] and header[4] == "wkhrsc (1)"


def test_every_input_line_is_accepted_or_rejected_with_reason(
    spark, awkward_data, tmp_path
):
    accepted_df = households.household_file_load(spark, awkward_data, tmp_path)
    rejected_df = spark.read.parquet(
        str(latest(spark, tmp_path, "household_load") / "status=rejected")
    )
    data_line_keys = [
        (name, i)
        for name, lines in RAW_CSV_FILES.items()
        for i in range(2, len(lines) + 1)
    ]
    assert_rows(
        accepted_df.select("file_name", "line_no").union(
            rejected_df.select("file_name", "line_no")
        ),
        data_line_keys,
    )
    reasons = dict(rejected_df.select("line_text", "reason").collect())
    assert [
        reasons[text]
        for text in (
            "3,4",
            "",
            "10,1",
            '12,1,1,1,"open,1',
            "NA,1,1,1,1,1",
            "7,1,1e3,1,1,1",
        )
    ] == [
        "no_header",
        "empty_line",
        "wrong_field_count",
        "broken_quoting",
        "missing_DOEID",
        "unreadable_TEMPHOME",
    ]


def test_file_load_supports_raw_files(spark, small_data, tmp_path):
    files_sql = "SELECT file_name, list(line_text ORDER BY line_no) FROM household_lines GROUP BY 1"
    for name, lines in connect_duckdb(small_data).execute(files_sql).fetchall():
        path = tmp_path / "household_lines" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    job = households.household_file_load
    assert_matches_sql(job(spark, str(tmp_path)), job, small_data)


def test_catalog_lists_column_names_and_positions(spark, awkward_data, tmp_path):
    households.file_column_catalog(spark, awkward_data, tmp_path)
    output_dir = latest(spark, tmp_path, "column_catalog")
    (names_file,) = output_dir.glob("names/file=a_plain.csv-*/**/*.txt")
    assert names_file.read_text().splitlines() == RAW_CSV_FILES["a/plain.csv"][0].split(
        ","
    )
    positions = dict(read_csv_rows(output_dir / "positions"))
    assert (positions["a/plain.csv"], positions["nothing_chosen.csv"]) == ("1,5,6", "")


def test_extract_has_header_in_every_part_file_and_is_replaced_on_rerun(
    spark, either_scale, awkward_data, tmp_path
):
    households.replicate_weight_extract(spark, awkward_data, tmp_path, pattern="^TEMP")
    extract_df = households.replicate_weight_extract(
        spark, awkward_data, tmp_path
    ).filter("file_name = 'a/plain.csv'")
    header, *expected = (
        row.kept_fields for row in extract_df.orderBy("line_no").collect()
    )
    written_rows = []
    for part_file in sorted(
        latest(spark, tmp_path, "column_extract").glob("file=a_plain.csv-*/**/*.txt")
    ):
        part_header, *rows = csv.reader(part_file.read_text("utf-8").splitlines())
        assert part_header == header == ["DOEID", "BRRWT1", "DOEID"]
        written_rows += rows
    assert written_rows == expected


@pytest.mark.parametrize("first", ["a/plain.csv", "B.csv"])
def test_upsert_is_order_independent_and_idempotent(
    spark, awkward_data, tmp_path, first
):
    job = households.household_release_upsert
    lines = generate_edge_case_rows(HOUSEHOLD_LINES)
    add_parquet_file(
        tmp_path / "one",
        HOUSEHOLD_LINES,
        [line for line in lines if line["file_name"] == first],
    )
    job(spark, str(tmp_path / "one"), tmp_path / "out")
    with fail_before_commit():
        job(spark, awkward_data, tmp_path / "out")
    for input_dir in (awkward_data, str(tmp_path / "one"), awkward_data):
        assert_matches_sql(job(spark, input_dir, tmp_path / "out"), job, awkward_data)


def test_upsert_merges_each_line_once_for_new_redelivered_and_appended_files(
    spark, tmp_path
):
    input_dir = tmp_path / "household_lines"
    input_dir.mkdir()

    def write_and_upsert(file_name, modified_day, *lines):
        (input_dir / file_name).write_text("\n".join(["DOEID,TEMPHOME", *lines]))
        os.utime(input_dir / file_name, (0, 86400 * modified_day))
        merged_df = households.household_release_upsert(
            spark, str(tmp_path), tmp_path / "out"
        )
        return merged_df.select("doeid", "n_versions", "temphome")

    assert_rows(write_and_upsert("a.csv", 1, "1,60"), [(1, 1, 60.0)])
    assert_rows(write_and_upsert("a.csv", 2, "1,60"), [(1, 1, 60.0)])
    assert_rows(write_and_upsert("b.csv", 3, "1,61"), [(1, 2, 61.0)])
    appended_df = write_and_upsert("a.csv", 4, "1,60", "2,70")
    assert_rows(appended_df, [(1, 2, 60.0), (2, 1, 70.0)])
    assert_rows(
        appended_df,
        households.household_release_upsert(spark, str(tmp_path))
        .select(appended_df.columns)
        .collect(),
    )


@pytest.mark.parametrize(
    "early", [(1, 2, 70), (2, 3, 70)], ids=["header_first", "header_last"]
)
def test_upsert_handles_file_split_across_runs(spark, tmp_path, early):
    job = households.household_release_upsert
    lines = {1: "DOEID", 2: "1", 3: "2", 63: "1", 64: "3", 70: "3"}
    file_metadata = {"file_name": "a.csv", "received_at": datetime(2020, 1, 1)}
    for line_numbers in (early, set(lines) - set(early)):
        add_parquet_file(
            tmp_path,
            HOUSEHOLD_LINES,
            [
                {**file_metadata, "line_no": i, "line_text": lines[i]}
                for i in line_numbers
            ],
        )
        assert_matches_sql(job(spark, str(tmp_path), tmp_path / "out"), job, tmp_path)


def test_temperatures_can_be_grouped_by_any_survey_column(spark, awkward_data):
    means_df = households.winter_temps_by_region(spark, awkward_data, by="division")
    sql = "SELECT division, count(*) FROM households WHERE heathome = 1 GROUP BY 1"
    assert_rows(
        means_df.select("division", "n"),
        connect_duckdb(awkward_data).execute(sql).fetchall(),
    )


def test_temperature_columns_and_grouping_are_configurable(spark, awkward_data):
    means_df = households.winter_temps_by_region(
        spark, awkward_data, columns=["temp_night"], by=None, missing="skip"
    )
    valid_filter = "FILTER (tempnite >= 0 AND nweight >= 0)"
    sql = f"SELECT count(*), sum(tempnite * nweight) {valid_filter} / sum(nweight) {valid_filter} FROM households WHERE heathome = 1"
    assert_rows(means_df, connect_duckdb(awkward_data).execute(sql).fetchall())


def test_summary_is_split_into_two_plot_tables(spark, small_data, tmp_path):
    households.internet_summary_reshape(spark, small_data, tmp_path)
    for plot, ruralities in (("levels", {"urban", "rural"}), ("differences", {"diff"})):
        rows = spark.read.parquet(
            str(latest(spark, tmp_path, "internet_plots") / f"plot={plot}")
        ).collect()
        assert {row.rurality for row in rows} == ruralities and len(rows) == 20 * len(
            ruralities
        )


def test_balance_table_is_written_in_display_order(spark, awkward_data, tmp_path):
    exams.exam_balance_table(spark, awkward_data, tmp_path)
    titles, _, levels, *_ = map(
        list, zip(*read_csv_rows(latest(spark, tmp_path, "balance_table"))[1:])
    )
    assert titles == ["Age Group"] * 3 + ["Gender"] * 3 + ["Education"] * 2
    assert levels == [
        "<20",
        "20+",
        "NA",
        "Female",
        "Male",
        "NA",
        "College Graduate/Some College",
        "No College/Age <20",
    ]
    by_gender_df = exams.exam_balance_table(
        spark, awkward_data, rows=["education"], column="gender"
    )
    assert by_gender_df.columns == ["var", "level", "Female", "Male", "NA", "pval"]


def test_raking_reports_largest_gap_from_target(spark, data, tmp_path):
    raked_totals = dict(
        homes.home_weight_raking(spark, data, tmp_path)
        .groupBy("division")
        .sum("raked_w")
        .collect()
    )
    sql = "SELECT division, sum(w) FROM home_waves WHERE survey_year = 2015 AND w > 0 AND rurality NOTNULL GROUP BY 1"
    gap, division = max(
        (abs(raked_totals[d] - target), d)
        for d, target in connect_duckdb(data).execute(sql).fetchall()
        if d in raked_totals
    )
    summary = dict(zip(*read_csv_rows(latest(spark, tmp_path, "raking_gap"))))
    assert (float(summary["largest_gap"]), summary["division"]) == (
        pytest.approx(gap),
        division,
    )


@pytest.mark.parametrize(
    "question",
    [
        batting.batting_stint_list,
        batting.batting_stint_average,
        batting.batting_max_hit_by_pitch,
        batting.batting_career_average,
        batting.batting_sum_of_stint_averages,
        batting.batting_season_hit_by_pitch,
        batting.batting_home_run_leaders,
        batting.batting_twenty_twenty_seasons,
    ],
    ids=lambda job: job.__name__,
)
def test_spark_sql_matches_dataframe_api(spark, awkward_data, question):
    api_df = question(spark, awkward_data)
    sql_df = batting.answer_by_sql(spark, awkward_data, question)
    assert sql_df.dtypes == api_df.dtypes
    assert_rows(sql_df, api_df.collect())


def test_home_run_leaders_are_sorted_descending(spark, data):
    job = batting.batting_home_run_leaders
    for leaders_df in (job(spark, data), batting.answer_by_sql(spark, data, job)):
        totals = [row.hr for row in leaders_df.collect()]
        assert len(totals) > 1 and totals == sorted(totals, reverse=True)


def test_custom_sql_binds_parameters_leaves_no_view_and_rejects_commands(
    spark, small_data
):
    sql = "WITH s AS (SELECT * FROM BATTING WHERE yearid = :year) SELECT DISTINCT yearid, '{x}' FROM s -- note\n;"
    assert_rows(
        batting.batting_sql_text(spark, small_data, sql, {"year": 2016}),
        [(2016, "{x}")],
    )
    assert not spark.catalog.tableExists("batting")
    with pytest.raises(ParseException):
        batting.batting_sql_text(spark, small_data, "DROP TABLE batting")


def test_named_table_contains_all_rows_and_is_never_overwritten(
    spark, small_data, tmp_path
):
    batting.batting_sql_table(spark, small_data, tmp_path / "a", name="stints")
    assert_rows(
        spark.sql("SELECT * FROM stints"),
        connect_duckdb(small_data).execute("FROM batting").fetchall(),
    )
    with pytest.raises(ValueError, match="other files"):
        batting.batting_sql_table(spark, small_data, tmp_path / "b", name="stints")


def test_default_table_is_written_once_per_source(
    spark, small_data, awkward_data, monkeypatch
):
    job = batting.batting_sql_table
    for source in (small_data, awkward_data):
        assert_matches_sql(job(spark, source), job, source)
        assert spark.catalog.tableExists(batting.batting_table_name(spark, source))
    tables = spark.catalog.listTables()
    monkeypatch.delattr(DataFrameWriter, "parquet")
    assert_matches_sql(job(spark, small_data + "/"), job, small_data)
    assert spark.catalog.listTables() == tables
