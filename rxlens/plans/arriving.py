"""Quality checks on patients, visits and care plans while their records arrive.

Each record is checked once, when it arrives. A visit after its patient's death needs two
records: the stream join keeps every visit and every death until the other side comes, however
late, and gives each pair once. On large streams use Spark's RocksDB state store, which keeps
this state on disk. The log is a file sink, so a restart with the same checkpoint folder neither
loses nor repeats an issue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxlens.plans.quality import BY_KEY, ISSUE_COLUMNS, issue_rows, issues
from rxlens.sources import specs
from rxlens.sources.extracts import extract_path
from rxlens.sources.loaders import load_extract, needed_columns
from rxlens.sources.specs import TableSpec

ON_ARRIVAL = tuple(BY_KEY[k] for k in ("death_before_birth", "negative_amount", "age_at_death", "span_encounters", "span_careplans"))


def arriving_table(spark: SparkSession, source_dir: str, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
    """The typed records of one extract, as files with them come into its folder."""
    reader = spark.readStream.schema(", ".join(f"`{c}` string" for c in needed_columns(spec)))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return load_extract(reader.parquet(extract_path(source_dir, spec.extract)), spec)


def arriving_issues(patients: DataFrame, encounters: DataFrame, careplans: DataFrame) -> DataFrame:
    """Issue rows of six checks over streams of typed records, each as soon as its records are there."""
    at_once = issues({"patients": patients, "encounters": encounters, "careplans": careplans}, ON_ARRIVAL)
    deaths = patients.where("deathdate IS NOT NULL").select(F.col("id").alias("_rx_patient"), F.col("deathdate").alias("_rx_deathdate"))
    visits = encounters.select("id", "patient_id", "start").join(deaths, F.col("patient_id") == F.col("_rx_patient"))
    return at_once.unionByName(issue_rows(visits, BY_KEY["encounter_after_death"]))


def log_arriving_issues(spark: SparkSession, source_dir: str, log: str, checkpoint: str, files_per_batch: int | None = None,
                        every: str | None = None) -> StreamingQuery:
    """Start logging issues to the Parquet folder ``log``: of all records there now, or on and on, ``every`` so often."""
    tables = [arriving_table(spark, source_dir, s, files_per_batch) for s in (specs.PATIENTS, specs.ENCOUNTERS, specs.CAREPLANS)]
    writer = arriving_issues(*tables).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start(log)


def read_log(spark: SparkSession, log: str) -> DataFrame:
    """The issues logged so far."""
    return spark.read.schema(", ".join(f"{c} string" for c in ISSUE_COLUMNS)).parquet(log)
