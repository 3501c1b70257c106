"""Streams end at the same result whatever the batches, the order, and the moments at which they were stopped."""

import time
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import RAW_CSV_FILES, generate_edge_case_rows
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_rows,
    latest,
    parquet_reads,
    fail_after_commit,
    fail_before_commit,
)
from weighbridge import streaming
from weighbridge.session import get_shuffle_partitions
from weighbridge.sources import schemas
from weighbridge.sources.outputs import Output
from weighbridge.streaming.runner import Feed, run

STREAMED_TABLES = {
    streaming.stream_building_use: [schemas.BUILDINGS],
    streaming.stream_exam_completion: [schemas.RESPONDENTS, schemas.DENTAL_EXAMS],
    streaming.stream_household_ingest: [schemas.HOUSEHOLD_LINES],
    streaming.stream_tree_latest: [schemas.TREE_READINGS],
    streaming.stream_tree_monthly: [schemas.TREE_READINGS],
    streaming.stream_tv_count_errors: [schemas.HOME_REPLICATES],
    streaming.stream_twenty_twenty: [schemas.BATTING],
}


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_shuffled_batches_and_stops_lose_and_double_nothing(spark, tmp_path, job):
    arrivals = tmp_path / "in"
    add_parquet_file(
        arrivals, schemas.HOME_WAVES, generate_edge_case_rows(schemas.HOME_WAVES)
    )

    def deliver(quarter):
        for table in STREAMED_TABLES[job]:
            add_parquet_file(
                arrivals, table, generate_edge_case_rows(table)[quarter::4]
            )

    def catch_up():
        return job(
            spark, str(arrivals), tmp_path / "out", streaming.Pace(files_per_batch=1)
        )

    deliver(0)
    assert_matches_sql(catch_up(), job, arrivals)
    deliver(1)
    with fail_before_commit():
        catch_up()
    with fail_after_commit():
        catch_up()
    deliver(2)
    deliver(3)
    assert_matches_sql(catch_up(), job, arrivals)
    assert_matches_sql(catch_up(), job, arrivals)


def test_a_correction_takes_a_season_off_the_list(spark, tmp_path):
    (tmp_path / "batting.parquet").mkdir()
    assert_rows(
        streaming.stream_twenty_twenty(spark, str(tmp_path), tmp_path / "out"), []
    )
    for hr, expected in (
        (25, [("a", 2001, 25, 20)]),
        (-10, []),
        (5, [("a", 2001, 20, 60)]),
    ):
        add_parquet_file(
            tmp_path,
            schemas.BATTING,
            [{"playerid": "a", "yearid": 2001, "stint": 1, "hr": hr, "sb": 20}],
        )
        assert_rows(
            streaming.stream_twenty_twenty(spark, str(tmp_path), tmp_path / "out"),
            expected,
        )


def ingest_stints(spark, folder, stints):
    names = ("playerid", "yearid", "hr", "sb")
    add_parquet_file(
        folder,
        schemas.BATTING,
        [{"stint": 1, **dict(zip(names, stint))} for stint in stints],
    )
    return streaming.stream_twenty_twenty(spark, str(folder), folder / "out")


def test_seasons_without_home_runs_or_stolen_bases_take_no_state(spark, tmp_path):
    idle = [
        ("zeros", 2001, 0, 0),
        ("nulls", 2001, None, None),
        ("mixed", 2001, 0, None),
        ("mixed", 2002, None, 0),
    ]
    counting = [
        ("hitter", 2001, 1, None),
        ("runner", 2001, 0, 1),
        ("corrected", 2001, -1, 0),
    ]
    ingest_stints(spark, tmp_path, idle + counting)
    state = spark.read.format("statestore").load(
        str(tmp_path / "out/twenty_twenty/checkpoint")
    )
    assert_rows(state.select("key.*"), [stint[:2] for stint in counting])


def test_zero_null_and_repeated_stints_add_up_across_batches(spark, tmp_path):
    unplaced = [(None, 2001, 30, 30), ("a", None, 30, 30), ("a", 1999, 30, 30)]
    idle = [("a", 2001, 0, 0), ("", 2001, None, None), ("b", 2001, 0, None)]
    qualified = [("a", 2001, 20, 20), ("", 2001, 21, 22)]
    for stints, expected in (
        (idle + unplaced, []),
        (
            [
                ("a", 2001, 10, None),
                ("a", 2001, 10, None),
                ("", 2001, 0, 22),
                ("b", 2001, -5, 5),
            ],
            [],
        ),
        ([("a", 2001, None, 20), ("", 2001, 21, 0), ("b", 2001, 20, 20)], qualified),
        (idle, qualified),
        (
            [("a", 2001, None, -1), ("", 2001, -2, 0), ("b", 2001, 5, 0)],
            [("b", 2001, 20, 25)],
        ),
    ):
        assert_rows(ingest_stints(spark, tmp_path, stints), expected)


def test_a_stream_with_state_writes_one_file_to_each_part_of_its_table(spark, tmp_path):
    stint = {"yearid": 2001, "stint": 1, "hr": 20, "sb": 20}
    for _ in range(2):
        add_parquet_file(
            tmp_path,
            schemas.BATTING,
            [{"playerid": f"player {i}", **stint} for i in range(300)],
        )
        seasons = streaming.stream_twenty_twenty(spark, str(tmp_path), tmp_path / "out")
        assert_matches_sql(seasons, streaming.stream_twenty_twenty, tmp_path)
        parts = latest(spark, tmp_path / "out", "twenty_twenty").glob("rows/_folder=*")
        assert [len(list(part.glob("*.parquet"))) for part in parts] == [
            1
        ] * get_shuffle_partitions(spark)


def test_a_stream_can_start_before_its_table_and_follow_it_until_stopped(
    spark, tmp_path
):
    settings = spark.conf.getAll
    with ThreadPoolExecutor() as background:
        pace = streaming.Pace(every="200 milliseconds")
        result = background.submit(
            streaming.stream_twenty_twenty, spark, str(tmp_path), tmp_path / "out", pace
        )
        while not spark.streams.active and not result.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for _ in range(2):
                add_parquet_file(
                    tmp_path,
                    schemas.BATTING,
                    [{"playerid": "a", "yearid": 2001, "stint": 1, "hr": 15, "sb": 15}],
                )
                # A look that began before the file came may end the first wait.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
    assert_rows(result.result(), [("a", 2001, 30, 30)])
    assert spark.conf.getAll == settings


def test_lines_wait_for_their_header_and_are_stored_by_name(spark, tmp_path):
    lines = generate_edge_case_rows(schemas.HOUSEHOLD_LINES)
    log = streaming.IngestLog(spark, tmp_path / "out")
    later = [
        (name, i)
        for name, texts in RAW_CSV_FILES.items()
        for i in range(2, len(texts) + 1)
    ]
    add_parquet_file(
        tmp_path,
        schemas.HOUSEHOLD_LINES,
        [line for line in lines if line["line_no"] > 1],
    )
    streaming.stream_household_ingest(spark, str(tmp_path), tmp_path / "out")
    assert_rows(
        log.rejected().drop("line_text"), [(*line, "no_header") for line in later]
    )

    add_parquet_file(
        tmp_path,
        schemas.HOUSEHOLD_LINES,
        [line for line in lines if line["line_no"] == 1],
    )
    streaming.stream_household_ingest(spark, str(tmp_path), tmp_path / "out")
    assert_rows(
        log.accepted()
        .drop("record")
        .union(log.rejected().select("file_name", "line_no")),
        later,
    )
    record = (
        log.accepted()
        .filter("file_name = 'a/plain.csv' AND line_no = 4")
        .first()
        .record
    )
    assert record == {
        "DOEID": "2",
        "REGIONC": None,
        "TEMPHOME": None,
        "NWEIGHT": "-3",
        "BRRWT1": 'a "b", c',
    }


def test_the_ingest_reads_only_the_waiting_lines_that_a_batch_releases(spark, tmp_path):
    log = streaming.IngestLog(spark, tmp_path)

    def take_in(batch, *line):
        with parquet_reads() as paths:
            log.take_in(
                spark.createDataFrame(
                    [line], "file_name string, line_no bigint, line_text string"
                ),
                batch,
            )
        return [path for path in paths if "/lines/" in path]

    assert not [
        path for batch in range(4) for path in take_in(batch, f"file {batch}", 2, "7")
    ]
    (released,) = take_in(4, "file 2", 1, "DOEID")
    assert released.endswith("batch-2/lines/status=waiting")
    assert not take_in(5, "file 2", 3, "8")
    assert_rows(log.accepted().drop("record"), [("file 2", 2), ("file 2", 3)])


@pytest.mark.parametrize("name", ["household_lines", "household_lines.csv"])
def test_a_stream_refuses_input_that_is_not_parquet(spark, tmp_path, name):
    (tmp_path / name).mkdir()
    with pytest.raises(ValueError, match="only Parquet"):
        streaming.stream_household_ingest(spark, str(tmp_path))


def test_a_file_without_a_declared_column_stops_a_stream_whenever_it_comes(
    spark, tmp_path
):
    add_parquet_file(tmp_path, schemas.BATTING, [{"stint": 1}])
    feed = Feed(spark, str(tmp_path), streaming.Pace(every="200 milliseconds"))
    arrivals = feed.read(schemas.BATTING.only("playerid", "yearid", "hr", "sb"))
    add_parquet_file(
        tmp_path, schemas.BATTING.only("playerid", "yearid", "hr"), [{"yearid": 2001}]
    )
    with pytest.raises(
        StreamingQueryException, match=r"part-001.parquet lacks column\(s\) sb"
    ):
        run(
            arrivals,
            "append",
            mock.Mock(side_effect=AssertionError),
            Output(spark, tmp_path, "out"),
            feed,
        )
    with pytest.raises(ValueError, match=r"part-001.parquet lacks column\(s\) sb"):
        streaming.stream_twenty_twenty(spark, str(tmp_path))
