"""Loading: file-order ids, strict parsing, missing markers, value split and CSV input."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rxlens.sources import specs
from rxlens.sources.extracts import MissingColumnError, scan_csv_extract, scan_extract
from rxlens.sources.loaders import load_extract, load_table
from rxlens.sources.row_ids import with_file_order_id


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="rxlens-test-")


def test_ids_follow_file_order_across_files(spark, data_root):
    """Several files: ids continue from file to file in path order, dense, no repeats."""
    src = spark.read.parquet(f"{data_root}/sf0.01/medication_extract.parquet")
    folder = _scratch() + "/meds"
    # Three files with different row counts, written in a known order.
    src.limit(3000).coalesce(1).write.parquet(folder + "/part=a")
    src.limit(1000).coalesce(1).write.parquet(folder + "/part=b")
    src.limit(2500).coalesce(1).write.parquet(folder + "/part=c")
    for path in [folder + "/part=a", folder + "/part=b", folder + "/part=c"]:
        assert len(spark.read.parquet(path).inputFiles()) == 1
    raw = spark.read.parquet(folder + "/part=*")
    scanned = scan_extract(spark, folder + "/part=*", with_position=True)
    ided = with_file_order_id(scanned, "id", True, len(scanned.inputFiles()))
    ids = [r.id for r in ided.select("id").collect()]
    assert sorted(ids) == list(range(1, raw.count() + 1))
    first_b = ided.where(F.col("id") == 3001).first()
    expected_b = spark.read.parquet(folder + "/part=b").first()
    assert first_b["start"] == expected_b["start"] and first_b["patient"] == expected_b["patient"]


@pytest.mark.parametrize("split_bytes", ["4096", "65536", "134217728"])
def test_csv_ids_do_not_depend_on_split_size(spark, data_root, split_bytes):
    src = spark.read.parquet(f"{data_root}/sf0.01/medication_extract.parquet").select("patient", "code", "start")
    folder = _scratch() + "/csv"
    src.coalesce(1).write.options(header=True, escape='"').csv(folder)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        scanned = scan_csv_extract(spark, folder, ["patient", "code", "start"], with_position=True)
        ided = with_file_order_id(scanned, "id", exact_positions=False)
        got = [(r.id, r.patient, r.code, r.start) for r in ided.orderBy("id").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = [(i + 1, r.patient, r.code, r.start) for i, r in enumerate(src.collect())]
    assert got == expected


def test_missing_markers_and_value_split(spark):
    # Made-up observation rows for the test.
    rows = [
        ("2020-01-01T10:00:00Z", "p", "NA", "laboratory", "1", "d", "12.5", "mg", "numeric"),
        ("2020-01-01T10:00:00Z", "p", "e", "vital-signs", "2", "d", " 7 ", "", "numeric"),
        ("2020-01-01T10:00:00Z", "p", "e", "survey", "3", "d", "NaN", "x", "numeric"),
        ("2020-01-01T10:00:00Z", "p", "e", "survey", "4", "d", "Infinity", None, "numeric"),
        ("2020-01-01T10:00:00Z", "p", "e", "survey", "5", "d", "free text, è", None, "text"),
        ("2020-01-01T10:00:00Z", "p", "e", "survey", "6", "d", "42", None, None),
        ("2020-01-01T10:00:00Z", "p", "e", "survey", "7", "d", "na", "n/a", "NUMERIC"),
    ]
    cols = ["date", "patient", "encounter", "category", "code", "description", "value", "units", "type"]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    raw = raw.select("*", F.lit("f").alias("_rx_file"), F.lit(0).cast("bigint").alias("_rx_block"),
                     (F.monotonically_increasing_id()).alias("_rx_pos"))
    out = {r.code: r for r in load_extract(raw, specs.OBSERVATIONS, input_files=1).collect()}
    assert out["1"].encounter_id is None and out["1"].value_numeric == 12.5 and out["1"].value_text is None
    assert out["2"].value_numeric == 7.0 and out["2"].units is None
    assert out["3"].value_numeric is None and out["3"].value_text is None
    assert out["4"].value_numeric is None
    assert out["5"].value_text == "free text, è" and out["5"].value_numeric is None
    assert out["6"].value_text == "42" and out["6"].value_numeric is None
    assert out["7"].value_text == "na" and out["7"].units is None  # "n/a" is a missing marker


def test_unreadable_value_fails_the_load(spark, data_root):
    folder = _scratch() + "/bad"
    src = spark.read.parquet(f"{data_root}/sf0.001/encounter_extract.parquet")
    # One deliberately corrupted timestamp, made up for the test.
    bad = src.withColumn("start", F.when(F.col("id") == src.first()["id"], F.lit("2020-13-45T00:00:00Z")).otherwise(F.col("start")))
    bad.write.parquet(folder + "/encounter_extract.parquet")
    with pytest.raises(Exception, match="unreadable timestamp_ntz"):
        load_table(spark, folder, specs.ENCOUNTERS).collect()


def test_missing_column_fails_before_running(spark, data_root):
    folder = _scratch() + "/nocol"
    spark.read.parquet(f"{data_root}/sf0.001/careplan_extract.parquet").drop("start").write.parquet(
        folder + "/careplan_extract.parquet"
    )
    with pytest.raises(MissingColumnError, match="start"):
        load_table(spark, folder, specs.CAREPLANS)


def test_columns_found_by_name_in_any_order_and_case(spark, data_root):
    folder = _scratch() + "/order"
    src = spark.read.parquet(f"{data_root}/sf0.001/patient_extract.parquet")
    src.select(*[F.col(c).alias(c.upper()) for c in reversed(src.columns)]).write.parquet(folder + "/patient_extract.parquet")
    a = load_table(spark, folder, specs.PATIENTS).collect()
    b = load_table(spark, f"{data_root}/sf0.001", specs.PATIENTS).collect()
    assert sorted(a) == sorted(b)


def _write_csv(path: str, text: str) -> None:
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_quotes_commas_and_order(spark):
    folder = _scratch() + "/q"
    # Made-up rows: a doubled quote, a comma, a non-breaking space and an empty value.
    _write_csv(folder, 'B,A,C\n"x ""y"", z",1,\n" tab ",2,""\n')
    rows = scan_csv_extract(spark, folder, ["a", "b", "c"]).collect()
    assert [tuple(r) for r in rows] == [("1", 'x "y", z', None), ("2", " tab ", None)]


def test_csv_ragged_row_fails(spark):
    folder = _scratch() + "/ragged"
    _write_csv(folder, "a,b,c\n1,2,3\n4,5\n")
    with pytest.raises(Exception, match="malformed CSV row"):
        scan_csv_extract(spark, folder, ["a", "b"]).collect()


def test_csv_missing_header_fails(spark):
    folder = _scratch() + "/header"
    _write_csv(folder, "a,b\n1,2\n")
    with pytest.raises(MissingColumnError, match="c"):
        scan_csv_extract(spark, folder, ["a", "c"])


@pytest.mark.parametrize("split_bytes", ["65536", "1048576", "134217728"])
def test_parquet_ids_do_not_depend_on_split_size(spark, data_root, split_bytes):
    """A file with many row groups, read in many splits, numbers rows as one split does."""
    src = spark.read.parquet(f"{data_root}/sf0.01/observation_extract.parquet")
    path = _scratch() + "/obs"
    old_block = spark.conf.get("parquet.block.size", None)
    spark.conf.set("parquet.block.size", "65536")
    try:
        src.coalesce(1).write.option("parquet.block.size", "65536").parquet(path)
    finally:
        if old_block is not None:
            spark.conf.set("parquet.block.size", old_block)
    reference = {r.id: (r.patient, r.date, r.code) for r in
                 with_file_order_id(scan_extract(spark, path, with_position=True), "id", True, 1).collect()}
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        scanned = scan_extract(spark, path, with_position=True)
        partitions = scanned.rdd.getNumPartitions()
        got = {r.id: (r.patient, r.date, r.code) for r in with_file_order_id(scanned, "id", True, 1).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(got) == list(range(1, src.count() + 1))
    assert got == reference
    if split_bytes == "65536":
        assert partitions > 1


def test_raw_value_filter_keeps_ids_and_rows(spark, data_root):
    from rxlens.sources.loaders import Tables

    t = Tables(spark, f"{data_root}/odd")
    limited = t.where("observations", code=("8302-2", "72514-3"))
    plain = t.observations.where(F.col("code").isin("8302-2", "72514-3"))
    assert sorted(limited.collect()) == sorted(plain.collect())
    with pytest.raises(ValueError, match="missing-value markers"):
        t.where("observations", code=("NA",))


def test_csv_delivery_loads_like_parquet(spark, data_root):
    """A CSV delivery of the same rows yields the same typed table, ids included."""
    from rxlens.sources.loaders import Tables

    folder = _scratch()
    src = spark.read.parquet(f"{data_root}/odd/medication_extract.parquet")
    (src.select(*reversed(src.columns)).coalesce(1).write
        .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(f"{folder}/medication_extract.csv"))
    from_csv = Tables(spark, folder, fmt="csv").medications
    from_parquet = Tables(spark, f"{data_root}/odd").medications
    assert sorted(from_csv.collect()) == sorted(from_parquet.collect())


def test_csv_rows_are_numbered_without_shuffling_them(spark, tmp_path):
    rows = spark.range(1000).selectExpr("cast(id as string) code", "repeat('x', 50) text")
    rows.coalesce(1).write.option("header", True).csv(f"{tmp_path}/t.csv")
    ided = with_file_order_id(scan_extract(spark, f"{tmp_path}/t.csv", "csv", with_position=True), "id", exact_positions=False)
    assert "Window" not in ided.select("id", "text")._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
    assert {r.id: r.code for r in ided.collect()} == {i + 1: str(i) for i in range(1000)}
