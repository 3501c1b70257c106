import gzip
import math
import random
import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    add_parquet_file,
    assert_rows,
    parquet_reads,
    count_scanned_rows,
)
from weighbridge.sources import keyed
from weighbridge.sources.delimited import read_delimited, write_delimited
from weighbridge.sources.footers import find_files_with_sentinels
from weighbridge.sources.key_ranges import build_key_ranges
from weighbridge.sources.outputs import Output
from weighbridge.sources.schemas import BATTING, BUILDINGS, TREE_READINGS, TableSchema
from weighbridge.sources.tables import read_table
from weighbridge.sources.text_lines import read_lines
from weighbridge.workspace import measure, shared_folder


def test_read_delimited_resolves_columns_by_name(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        'NOTE;X;Extra;ID\n"a;""b""";1.5;?;1\nNA;;?;2\n x ;warm;?;3\n'
    )
    df = read_delimited(
        spark,
        str(tmp_path / "t.csv"),
        {"id": "int", "x": "double", "note": "string"},
        sep=";",
    )
    assert_rows(df, [(1, 1.5, 'a;"b"'), (2, None, None), (3, None, " x ")])
    with pytest.raises(ValueError, match="absent"):
        read_delimited(spark, str(tmp_path / "t.csv"), {"absent": "int"}, sep=";")


def test_delimited_round_trip_is_lossless(spark, tmp_path):
    rows = [(0.1 + 0.2, 'é, "q"'), (-1e-300, " pad "), (None, None)]
    write_delimited(
        spark.createDataFrame(rows, "x double, s string"), str(tmp_path / "t")
    )
    assert set(
        read_delimited(
            spark, str(tmp_path / "t"), {"x": "double", "s": "string"}
        ).collect()
    ) == set(rows)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="batting.parquet"):
        read_table(spark, str(tmp_path), BATTING)


def test_line_numbers_are_continuous_across_file_splits(spark, either_scale, tmp_path):
    root = tmp_path / "in coming"
    files = {
        "a b+c%/long.csv": [f"line {i}" * (i % 3) for i in range(3000)],
        "short.csv.gz": ["x", "y"],
    }
    for name, lines in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        content = "\r\n".join(lines).encode()
        (root / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        df = read_lines(spark, str(root)).drop("received_at")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows(
        df,
        [
            (name, i, line)
            for name, lines in files.items()
            for i, line in enumerate(lines, start=1)
        ],
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_uses_temp_dir_only_if_checkpoint_dir_is_unset(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    for conf in ({"spark.checkpoint.dir": "hdfs:///shared"}, {}):
        assert (
            shared_folder(SimpleNamespace(conf=conf, sparkContext=context))
            == checkpoint_dirs[-1]
        )
    assert (
        checkpoint_dirs[0] == "hdfs:///shared"
        and Path(checkpoint_dirs[1]).parent == tmp_path
    )


def test_measure_reports_uncompressed_size(spark):
    measured = measure(
        spark.range(10).selectExpr(
            "repeat('x', 1000) AS text", "array_repeat(0L, 100) AS list"
        )
    )
    assert measured.n_rows == 10 and measured.n_bytes >= 10 * 1800


def test_interrupted_write_keeps_previous_version_as_latest(spark, tmp_path):
    output = Output(spark, tmp_path, "out")
    first = output.build_once(spark.range(1).write.parquet)
    with pytest.raises(KeyboardInterrupt), output.new_version() as interrupted:
        spark.range(2).write.parquet(interrupted)
        raise KeyboardInterrupt
    assert output.latest() == first
    with output.new_version() as third:
        spark.range(3).write.parquet(third)
    assert output.finished() == [first, third]


def make_counts_table(spark, output_dir):
    return keyed.KeyedTable(
        keyed.BatchLog(spark, output_dir, "counts"), ["k"], "k string, n bigint"
    )


def add(table, batch_id, rows):
    changes = table.log.spark.createDataFrame(rows, table.schema).coalesce(1)
    table.upsert(
        changes,
        batch_id,
        lambda combined: combined.groupBy("k").agg(F.sum("n").alias("n")),
    )


def test_upsert_is_idempotent_and_rejects_older_batches(spark, tmp_path):
    assert make_counts_table(spark, tmp_path).read().collect() == []
    for batch_id in (0, 1, 1):
        add(
            make_counts_table(spark, tmp_path),
            batch_id,
            [(None, 1), (f"only {batch_id}", 5)],
        )
    assert_rows(
        make_counts_table(spark, tmp_path).read(),
        [(None, 2), ("only 0", 5), ("only 1", 5)],
    )
    with pytest.raises(ValueError, match="another checkpoint"):
        add(make_counts_table(spark, tmp_path), 0, [("late", 1)])


def test_compaction_keeps_all_rows_and_removes_only_current_run_versions(
    spark, tmp_path
):
    add(make_counts_table(spark, tmp_path), 0, [("early", 1)])
    table = make_counts_table(spark, tmp_path)
    previous_run_version = table.log.output.latest()
    for batch_id in range(1, 8):
        add(table, batch_id, [("often", 1)])
    assert_rows(table.read(), [("early", 1), ("often", 7)])
    assert Path(previous_run_version).exists() and len(table.log.output.finished()) <= 4


def test_upsert_reads_and_writes_only_affected_partitions(spark, tmp_path):
    table = make_counts_table(spark, tmp_path)
    table.upsert(spark.range(80_000).selectExpr("string(id) AS k", "1L AS n"), 0)
    with parquet_reads() as paths:
        add(table, 1, [("17", 5)])
    assert len(set(paths)) == 1 and spark.read.parquet(paths[0]).count() < 11_000
    assert spark.read.parquet(f"{table.log.output.latest()}/rows").count() == 1
    assert_rows(table.read().selectExpr("count(1)", "sum(n)"), [(80_000, 80_005)])


def test_random_keys_scan_one_page_each_without_rewriting_base_layer(spark, tmp_path):
    table = make_counts_table(spark, tmp_path)
    rng = random.Random(1)
    n_written = 0
    table.upsert(spark.range(500_000).selectExpr("string(id) AS k", "1L AS n"), 0)
    for batch_id in range(1, 21):
        rows = [(str(key), 1) for key in rng.sample(range(500_000), 100)]
        add(table, batch_id, rows)
        n_written += spark.read.parquet(f"{table.log.output.latest()}/rows").count()
    assert n_written < 10_000 and all(
        len(layers) <= 6 for layers in table.log.manifest()["layers"]["rows"]
    )
    matched = table.look_up(spark.createDataFrame(rows, table.schema))
    assert (
        100 <= count_scanned_rows(matched) <= 100 * keyed.PAGE_ROWS + 2000
        and matched.filter("n > 1").count() == 100
    )
    assert_rows(table.read().selectExpr("count(1)", "sum(n)"), [(500_000, 502_000)])


@pytest.mark.parametrize("named", [0, keyed.MAX_NAMED_KEYS])
def test_keys_match_with_and_without_key_list_pushdown(
    spark, tmp_path, monkeypatch, named
):
    monkeypatch.setattr(keyed, "MAX_NAMED_KEYS", named)
    monkeypatch.setattr(keyed, "BYTES_PER_NAMED_KEY", 1)
    table = make_counts_table(spark, tmp_path)
    keys = [None, "", "it's \\ é😀", *map(str, range(300))]
    add(table, 0, [(key, 1) for key in [*keys, "other"]])
    add(table, 1, [(key, 2) for key in [*keys, "new"]])
    add(table, 2, [])
    assert_rows(table.read(), [("other", 1), ("new", 2), *((key, 3) for key in keys)])


@pytest.mark.parametrize(
    "kind, key", [("bigint", "id"), ("string", "format_string('T%08d', id)")]
)
def test_outlier_keys_in_large_batch_do_not_cause_full_scan(spark, tmp_path, kind, key):
    table = keyed.KeyedTable(
        keyed.BatchLog(spark, tmp_path, "counts"), ["k"], f"k {kind}, n bigint"
    )
    table.upsert(spark.range(1_000_000).selectExpr(f"{key} AS k", "id AS n"), 0)
    ids = spark.range(990_000, 1_010_000).union(spark.range(7, 990_000, 9900))
    matched = table.look_up(ids.selectExpr(f"{key} AS k"))
    assert 10_100 <= count_scanned_rows(matched) <= 40_000
    assert (
        "Exchange hashpartitioning"
        not in matched._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(n for _, n in matched.collect()) == [
        *range(7, 990_000, 9900),
        *range(990_000, 1_000_000),
    ]


@pytest.mark.parametrize(
    "key",
    [
        "(id - 500) * (id - 500) * (id - 500)",
        "repeat(translate(string(id), '012', 'é😀 '), int(id % 3))",
        "date_add(DATE '2020-01-01', int(id))",
        "pow(-1.5D, id - 500)",
    ],
)
def test_key_ranges_respect_limit_and_cover_each_key_exactly_once(spark, key):
    keys = spark.range(0, 1000, 1, 1).selectExpr(
        "id % 2 AS part", f"if(id < 2, NULL, {key}) AS key"
    )
    ranges = build_key_ranges(keys, limit=100)
    key_type = dict(keys.dtypes)["key"]
    predicates = ", ".join(
        f"part = {r.part} AND {r.condition('key', key_type)}" for r in ranges
    )
    assert (4 if key_type == "double" else 5) <= len(ranges) <= 100
    assert (
        keys.filter(
            f"size(filter(array({predicates}), inside -> inside)) != 1"
        ).collect()
        == []
    )


def test_layer_count_and_write_amplification_grow_logarithmically():
    layers, n_written = [], 0
    for batch_id in range(1, 10_001):
        merged = keyed.layers_to_merge(layers)
        layers[len(layers) - len(merged) :] = [
            (str(batch_id), 1 + sum(size for _, size in merged))
        ]
        n_written += layers[-1][1]
        assert len(layers) <= math.log2(batch_id) + 2
    assert n_written <= 10_000 * math.log2(10_000)


def to_spark_only_path(spark, folder) -> str:
    """Mount the directory in ViewFS and return a URI that only Spark's readers can open."""
    mount = f"mount{abs(hash(str(folder)))}"
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./top", folder.parent.as_uri()
    )
    return f"viewfs://{mount}/top/{folder.name}"


@pytest.mark.parametrize("only_spark_reads", [False, True])
@pytest.mark.parametrize("column", ["reading_id", "tree", "age", "measured_at"])
def test_detects_column_missing_from_one_file_on_any_filesystem(
    spark, tmp_path, only_spark_reads, column
):
    folder = tmp_path / "in coming"
    data_dir = to_spark_only_path(spark, folder) if only_spark_reads else str(folder)
    # All-null columns don't count as missing, nor does a column that happens to contain its sentinel value.
    add_parquet_file(folder, TREE_READINGS, [{"age": -1.79e308}])
    assert len(read_table(spark, data_dir, TREE_READINGS).collect()) == 1
    add_parquet_file(
        folder,
        TREE_READINGS.only(*TREE_READINGS.columns.keys() - {column}),
        [{"circumference": 2.0}],
    )
    with pytest.raises(
        Exception, match=rf"part-001.parquet lacks column\(s\) {column}\b"
    ) as exc_info:
        read_table(spark, data_dir, TREE_READINGS).collect()
    assert exc_info.type is ValueError or (only_spark_reads and column == "measured_at")


def test_schema_check_handles_boolean_and_partition_columns_on_spark_only_path(
    spark, tmp_path
):
    table = TableSchema("visits", {"insured": "boolean", "w": "float", "state": "int"})
    data_dir = to_spark_only_path(spark, tmp_path)
    visits = spark.range(4).selectExpr(
        "boolean(NULL) AS insured", "float(id) AS w", "int(id % 2) AS state"
    )
    visits.write.parquet(f"{tmp_path}/visits.parquet", partitionBy="state")
    assert read_table(spark, data_dir, table).count() == 4
    visits.drop("insured").write.parquet(
        f"{tmp_path}/visits.parquet", mode="append", partitionBy="state"
    )
    with pytest.raises(ValueError, match=r"lacks column\(s\) insured$"):
        read_table(spark, data_dir, table)


@pytest.mark.parametrize(
    "table", [TREE_READINGS, BUILDINGS], ids=lambda table: table.name
)
def test_schema_check_scans_no_rows_of_valid_files(spark, data, table):
    flagged_files = find_files_with_sentinels(
        spark, [f"{data}/{table.name}.parquet"], table
    )
    assert count_scanned_rows(flagged_files) == 0 and flagged_files.isEmpty()
