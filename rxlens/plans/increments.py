"""Bringing published tables up to date with a new delivery, writing only what changed.

Rows are compared as a multiset over all loaded columns but the surrogate id. Stored files
without removed rows are taken over as they are; of the others, the remaining rows are written
anew. Added rows get new files and ids above those in use. All seven tables change together,
when the new run's marker is written; a delivery without changes writes no run at all.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxlens.functions.constants import constant_table
from rxlens.plans.refresh import stage_and_check
from rxlens.plans.store import commit, latest_run, new_run_id, run_dir, table_paths
from rxlens.session import checkpoint_root, remove_own_folder
from rxlens.sources import specs
from rxlens.sources.extracts import scan_parquet_extract
from rxlens.sources.loaders import open_tables
from rxlens.sources.row_ids import with_file_order_id
from rxlens.sources.specs import TableSpec

KEY = ["_rx_key1", "_rx_key2"]
# Copies of one added row made by one task.
COPIES_AT_ONCE = 10_000
# Row numbers sent to every task at once, at two bytes each (more only if one file has more).
PLACES_AT_ONCE = 20_000_000
BLOCK_ROWS = 1024


def row_key(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes of a row's values, nulls included; equal rows alone have both in common."""
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return [F.xxhash64(missing, *columns).alias(KEY[0]), F.xxhash64(*columns, missing).alias(KEY[1])]


def _from_run(path: Column) -> Column:
    return F.concat(F.lit("run="), F.substring_index(path, "/run=", -1))


def _from_run_path(path: str) -> str:
    return "run=" + path.rsplit("/run=", 1)[-1]


def _place() -> list[Column]:
    return [_from_run(F.col("_metadata.file_path")).alias("file"), F.col("_metadata.row_index").alias("row")]


def _files(df: DataFrame) -> list[str]:
    return [_from_run_path(f) for f in df.inputFiles()]


def changed_rows(stored: DataFrame, new: DataFrame, content: list[str]) -> DataFrame:
    """Keys of the rows that one side has more often, with their number there: (key, removed, added)."""
    one, none = F.lit(1).alias("n"), F.lit(-1).alias("n")
    both = new.select(*row_key(content), one).unionByName(stored.select(*row_key(content), none))
    return both.groupBy(*KEY).agg(F.sum("n").alias("n")).where("n != 0").select(
        *KEY, F.greatest(-F.col("n"), F.lit(0)).alias("removed"), F.greatest("n", F.lit(0)).alias("added"))


def removed_places(stored: DataFrame, changed: DataFrame, content: list[str]) -> DataFrame:
    """File and row number of the rows to take out; of equal rows, those in the first files go.

    Copies are first counted per file, so that no task ranks more copies than one file has.
    """
    places = stored.select(*row_key(content), *_place())
    places = places.join(changed.where("removed > 0").select(*KEY, "removed"), KEY)
    earlier = Window.partitionBy(*KEY).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    shares = places.groupBy(*KEY, "file", "removed").agg(F.count(F.lit(1)).alias("n")).select(
        *KEY, "file", (F.col("removed") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("share")).where("share > 0")
    rank = F.row_number().over(Window.partitionBy(*KEY, "file").orderBy("row"))
    return places.join(shares, [*KEY, "file"]).withColumn("rank", rank).where("rank <= share").select("file", "row")


def first_places(new: DataFrame, changed: DataFrame, content: list[str]) -> DataFrame:
    """File and row number of one copy of every added row."""
    places = new.select(*row_key(content), F.struct(*_place()).alias("place"))
    return places.join(changed.where("added > 0").select(*KEY), KEY).groupBy(*KEY).agg(F.min("place").alias("place")).select("place.*")


def split_by_places(rows: DataFrame, places: DataFrame, at_places: bool) -> Iterator[DataFrame]:
    """The rows of the files named in ``places``, in parts: those at the places, or all others.

    Row numbers are sent to the rows, file by file, so that whole rows are never shuffled.
    """
    block, offset = F.floor(F.col("row") / BLOCK_ROWS).alias("block"), (F.col("row") % BLOCK_ROWS).cast("smallint")
    batches, size = [[]], 0
    for file, n in places.groupBy("file").count().orderBy("file").collect():  # names of files, which the driver lists anyway
        if batches[-1] and size + n > PLACES_AT_ONCE:
            batches.append([])
            size = 0
        batches[-1].append(file)
        size += n
    paths = {_from_run_path(f): f for f in rows.inputFiles()}
    for files in filter(None, batches):
        listed = places.where(F.col("file").isin(files)).groupBy("file", block).agg(F.collect_list(offset).alias("places"))
        part = rows.sparkSession.read.schema(rows.schema).parquet(*[paths[f] for f in files]).select("*", *_place()).select("*", block)
        found = F.coalesce(F.array_contains("places", offset), F.lit(False))
        yield part.join(F.broadcast(listed), ["file", "block"], "left").where(found == at_places).select(*rows.columns)


def added_rows(new: DataFrame, changed: DataFrame, content: list[str]) -> DataFrame:
    """The added rows, each as often as it was added."""
    rows = new.select(*content, *row_key(content)).join(changed.where("added > 0").select(*KEY, "added"), KEY).dropDuplicates(KEY)
    size = F.lit(COPIES_AT_ONCE)
    blocks = rows.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("added") - 1) / size))))
    copies = F.least(size, F.col("added") - F.col("block") * size)
    return blocks.repartition(*KEY, "block").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), copies))).select(*content)


def _update_table(spark: SparkSession, spec: TableSpec, stored: DataFrame, new: DataFrame, scratch: str, target: str):
    """Writes what changed in one table below ``target``: (added, removed, unchanged, the table's files)."""
    content = [c for c in spec.columns if not (c == "id" and spec.surrogate_id)]
    changed_rows(stored, new, content).write.parquet(f"{scratch}/changed")
    changed = spark.read.parquet(f"{scratch}/changed")
    removed, added = changed.agg(F.coalesce(F.sum("removed"), F.lit(0)), F.coalesce(F.sum("added"), F.lit(0))).first()
    files = _files(stored)
    before = stored.count()
    if removed:
        removed_places(stored, changed, content).write.parquet(f"{scratch}/removed")
        places = spark.read.parquet(f"{scratch}/removed")
        touched = {r.file for r in places.select("file").distinct().collect()}
        for part in split_by_places(stored, places, at_places=False):
            part.select(*spec.columns).write.mode("append").parquet(f"{target}/kept")
        files = [f for f in files if f not in touched] + _files(spark.read.parquet(f"{target}/kept"))
    if added:
        first_places(new, changed, content).write.parquet(f"{scratch}/first")
        found = split_by_places(new, spark.read.parquet(f"{scratch}/first"), at_places=True)
        rows = added_rows(reduce(DataFrame.unionAll, found), changed, content)
        if spec.surrogate_id:
            rows.write.parquet(f"{scratch}/added")
            highest = stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
            placed = scan_parquet_extract(spark, f"{scratch}/added", with_position=True)
            rows = with_file_order_id(placed, "id", input_files=len(placed.inputFiles())).withColumn("id", F.col("id") + F.lit(highest))
        rows.select(*spec.columns).write.parquet(f"{target}/added")
        files += _files(spark.read.parquet(f"{target}/added"))
    return int(added), int(removed), before - int(removed), files


def incremental_refresh(spark: SparkSession, source, target_root: str) -> DataFrame:
    """Update the newest run below ``target_root``: (table_name, added, removed, unchanged, row_count).

    Unchanged rows keep their surrogate ids. Raises ``ConstraintViolation``, writing nothing, when a
    check finds violations, and ``FileNotFoundError`` where no full refresh has run yet.
    """
    base = latest_run(spark, target_root)
    if base is None:
        raise FileNotFoundError(f"no committed run below {target_root}; run full_refresh first")
    target = run_dir(target_root, new_run_id())
    folder = run_dir(f"{checkpoint_root(spark)}/rxlens-refresh", uuid.uuid4().hex)  # files are named from run= on
    report, files = [], {}
    try:
        staged = stage_and_check(spark, open_tables(spark, source), folder)
        for s in specs.TABLES:
            stored = spark.read.parquet(*table_paths(spark, base, s.table))
            added, removed, unchanged, files[s.table] = _update_table(
                spark, s, stored, staged[s.table], f"{folder}/changes/{s.table}", f"{target}/{s.table}")
            report.append((s.table, added, removed, unchanged, unchanged + added))
    finally:
        remove_own_folder(spark, folder)
    if any(added or removed for _, added, removed, _, _ in report):
        commit(spark, target, {r[0]: r[-1] for r in report}, files)
    return constant_table(spark, report, "table_name string, added bigint, removed bigint, unchanged bigint, row_count bigint")
