"""Data-quality checks, the issue log, violation rates and the overall quality score.

Each :class:`Check` holds everything about one rule: its name, table and category, the
population it applies to (the rate's denominator), the predicate that flags a row, and the
issue message. The issue rows, the rates and the score are all generated from the same rule
objects, and a table's rules are evaluated together in a single pass over it. A null in a
tested column flags nothing. Flagged rows are only reported; they are never removed.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlens.functions.text import date_text, double_text, timestamp_text
from rxlens.sources import specs

log = logging.getLogger("rxlens.quality")

HEIGHT_CODE = "8302-2"
PAIN_CODE = "72514-3"
MEASURED_CATEGORIES = ("laboratory", "vital-signs")
# Longest plausible life: 120 years of 365.25 days.
MAX_LIFESPAN_DAYS = 120 * 365.25

ISSUE_COLUMNS = ["check_name", "table_name", "record_id", "issue_description"]


@dataclass(frozen=True)
class Check:
    key: str
    check_name: str
    table: str
    category: str
    population: Callable[[], Column]
    violation: Callable[[], Column]
    message: Callable[[], Column]
    needs_deathdate: bool = False
    # Exact extract values that define the population, when it is a plain list of values;
    # a job running this check alone can then limit the scan to those rows.
    keep: tuple[tuple[str, tuple[str, ...]], ...] = ()


def _c(name: str) -> Column:
    return F.col(name)


def _span(table: str, as_text: Callable[[Column], Column]) -> Check:
    return Check(
        key=f"span_{table}",
        check_name="stop_before_start",
        table=table,
        category="Consistency",
        population=lambda: _c("stop").isNotNull(),
        violation=lambda: _c("stop") < _c("start"),
        message=lambda: F.concat(
            F.lit("Stop ("), as_text(_c("stop")), F.lit(") is before start ("), as_text(_c("start")), F.lit(")")
        ),
    )


def _first_negative() -> Column:
    expr = None
    for name in ("income", "healthcare_expenses", "healthcare_coverage"):
        msg = F.concat(F.lit(f"{name} is negative ("), _c(name).cast("string"), F.lit(")"))
        cond = _c(name) < 0
        expr = F.when(cond, msg) if expr is None else expr.when(cond, msg)
    return expr


def _age_years() -> Column:
    days = F.datediff(_c("deathdate"), _c("birthdate")).cast("decimal(10,0)")
    return F.round(days / F.lit(365.25).cast("decimal(5,2)"), 1).cast("decimal(10,1)").cast("string")


CHECKS: tuple[Check, ...] = (
    Check(
        key="missing_units",
        check_name="missing_units_on_measurement",
        table="observations",
        category="Completeness",
        population=lambda: _c("category").isin(*MEASURED_CATEGORIES),
        violation=lambda: _c("units").isNull(),
        message=lambda: F.concat(
            F.lit("Lab/vital-sign observation ("), _c("code"), F.lit(" - "), _c("description"),
            F.lit(") has no units recorded"),
        ),
        keep=(("category", MEASURED_CATEGORIES),),
    ),
    Check(
        key="death_before_birth",
        check_name="deathdate_before_birthdate",
        table="patients",
        category="Consistency",
        population=lambda: F.lit(True),
        violation=lambda: _c("deathdate") < _c("birthdate"),
        message=lambda: F.concat(
            F.lit("Deathdate ("), date_text(_c("deathdate")), F.lit(") is before birthdate ("),
            date_text(_c("birthdate")), F.lit(")"),
        ),
    ),
    _span("conditions", date_text),
    _span("medications", timestamp_text),
    _span("careplans", date_text),
    _span("encounters", timestamp_text),
    Check(
        key="encounter_after_death",
        check_name="encounter_after_death",
        table="encounters",
        category="Consistency",
        population=lambda: _c("_rx_deathdate").isNotNull(),
        violation=lambda: F.to_date(_c("start")) > _c("_rx_deathdate"),
        message=lambda: F.concat(
            F.lit("Encounter start ("), date_text(F.to_date(_c("start"))),
            F.lit(") is after patient deathdate ("), date_text(_c("_rx_deathdate")), F.lit(")"),
        ),
        needs_deathdate=True,
    ),
    Check(
        key="negative_amount",
        check_name="negative_dollar_amount",
        table="patients",
        category="Plausibility",
        population=lambda: F.lit(True),
        violation=lambda: (_c("income") < 0) | (_c("healthcare_expenses") < 0) | (_c("healthcare_coverage") < 0),
        message=_first_negative,
    ),
    Check(
        key="age_at_death",
        check_name="implausible_age_at_death",
        table="patients",
        category="Plausibility",
        population=lambda: _c("deathdate").isNotNull(),
        violation=lambda: F.datediff(_c("deathdate"), _c("birthdate")) > F.lit(MAX_LIFESPAN_DAYS),
        message=lambda: F.concat(F.lit("Age at death is "), _age_years(), F.lit(" years")),
    ),
    Check(
        key="height",
        check_name="implausible_height",
        table="observations",
        category="Plausibility",
        population=lambda: _c("code") == HEIGHT_CODE,
        violation=lambda: (_c("value_numeric") < 0) | (_c("value_numeric") > 300),
        message=lambda: F.concat(
            F.lit("Body Height value "), double_text(_c("value_numeric")), F.lit(" "),
            F.coalesce(_c("units"), F.lit("")), F.lit(" is outside 0-300cm"),
        ),
        keep=(("code", (HEIGHT_CODE,)),),
    ),
    Check(
        key="pain_score",
        check_name="implausible_pain_severity",
        table="observations",
        category="Plausibility",
        population=lambda: _c("code") == PAIN_CODE,
        violation=lambda: (_c("value_numeric") < 0) | (_c("value_numeric") > 10),
        message=lambda: F.concat(
            F.lit("Pain severity value "), double_text(_c("value_numeric")), F.lit(" is outside the 0-10 scale")
        ),
        keep=(("code", (PAIN_CODE,)),),
    ),
)
BY_KEY = {c.key: c for c in CHECKS}


def check_input(tables: dict[str, DataFrame], table: str, checks, source: DataFrame | None = None) -> DataFrame:
    """The frame a table's checks read, with the patient's death date when a check needs it.

    Only deceased patients are joined (left, so other rows stay for the other checks).
    ``source`` replaces the table itself, e.g. with one already limited to a population.
    """
    df = tables[table] if source is None else source
    if any(c.needs_deathdate for c in checks):
        deceased = tables["patients"].where(F.col("deathdate").isNotNull()).select(
            F.col("id").alias("_rx_patient"), F.col("deathdate").alias("_rx_deathdate")
        )
        df = df.join(deceased, df["patient_id"] == deceased["_rx_patient"], "left")
    return df


def flagged(tables: dict[str, DataFrame], check: Check, source: DataFrame | None = None) -> DataFrame:
    """Issue rows of one check: (check_name, table_name, record_id, issue_description).

    ``source`` may replace the checked table with one limited to the check's population.
    """
    return issue_rows(check_input(tables, check.table, [check], source), check)


def issue_rows(df: DataFrame, check: Check) -> DataFrame:
    """Issue rows of one check over ``df``, which has every column that the check reads."""
    return df.where(check.population() & check.violation()).select(
        F.lit(check.check_name).alias("check_name"),
        F.lit(check.table).alias("table_name"),
        F.col("id").cast("string").alias("record_id"),
        check.message().alias("issue_description"),
    )


def issues(tables: dict[str, DataFrame], checks: tuple[Check, ...] = CHECKS) -> DataFrame:
    """Issue rows of every check; a record failing two checks appears under each.

    Rules on the same table are evaluated in one pass: each row yields an array of the
    messages of the rules it breaks, which is then exploded.
    """
    parts = []
    for table in dict.fromkeys(c.table for c in checks):
        mine = [c for c in checks if c.table == table]
        df = check_input(tables, table, mine)
        hits = F.array(
            *[
                F.when(c.population() & c.violation(), F.struct(
                    F.lit(c.check_name).alias("check_name"), c.message().alias("issue_description")
                ))
                for c in mine
            ]
        )
        parts.append(
            df.select(F.col("id").cast("string").alias("record_id"), F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("_rx_h"))
            .select(
                F.col("_rx_h.check_name").alias("check_name"),
                F.lit(table).alias("table_name"),
                "record_id",
                F.col("_rx_h.issue_description").alias("issue_description"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_rates(tables: dict[str, DataFrame], checks: tuple[Check, ...] = CHECKS) -> DataFrame:
    """Per check: violations, applicable rows and the rate in percent (0.0 when nothing applies).

    One aggregate per table counts every rule's population and violations at once.
    """
    parts = []
    for table in dict.fromkeys(c.table for c in checks):
        mine = [c for c in checks if c.table == table]
        df = check_input(tables, table, mine)
        row = df.agg(
            *[F.count_if(c.population()).alias(f"a{i}") for i, c in enumerate(mine)],
            *[F.count_if(c.population() & c.violation()).alias(f"v{i}") for i, c in enumerate(mine)],
        )
        per_check = F.array(
            *[
                F.struct(
                    F.lit(c.check_name).alias("check_name"),
                    F.lit(c.table).alias("table_name"),
                    F.lit(c.category).alias("category"),
                    F.col(f"v{i}").cast("bigint").alias("violations"),
                    F.col(f"a{i}").cast("bigint").alias("applicable"),
                )
                for i, c in enumerate(mine)
            ]
        )
        parts.append(row.select(F.inline(per_check)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rate = F.coalesce(F.try_divide(F.col("violations") * F.lit(100.0), F.col("applicable")), F.lit(0.0))
    return out.withColumn("rate", rate.cast("double"))


def row_counts(tables: dict[str, DataFrame], with_total: bool = True) -> DataFrame:
    """Rows per table, in load order, plus a ``TOTAL`` row (a rollup over the counts)."""
    parts = [tables[s.table].agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(s.table).alias("table_name"), "row_count") for s in specs.TABLES if s.table in tables]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    if not with_total:
        return counts
    return counts.rollup("table_name").agg(F.sum("row_count").cast("bigint").alias("row_count")).select(
        F.coalesce(F.col("table_name"), F.lit("TOTAL")).alias("table_name"), "row_count"
    )


def null_rates(df: DataFrame, column: str = "reasoncode", active: Column | None = None) -> DataFrame:
    """Percent of rows with ``column`` null, overall and among active rows (null stop)."""
    active = F.col("stop").isNull() if active is None else active
    missing = F.col(column).isNull()
    return df.agg(
        F.try_divide(F.count_if(missing) * F.lit(100.0), F.count(F.lit(1))).cast("double").alias("overall_rate"),
        F.try_divide(F.count_if(missing & active) * F.lit(100.0), F.count_if(active)).cast("double").alias("active_rate"),
    )


def _totals_frame(counts: DataFrame, rates: DataFrame) -> DataFrame:
    # Long form: table counts tagged 'rows', check violations tagged 'violations'.
    return counts.where(F.col("table_name") != "TOTAL").select(
        F.lit("rows").alias("_rx_kind"), F.col("row_count").alias("_rx_n")
    ).unionByName(rates.select(F.lit("violations").alias("_rx_kind"), F.col("violations").alias("_rx_n")))


def _score(total_rows: Column, total_violations: Column) -> Column:
    return F.try_divide((total_rows - total_violations) * F.lit(100.0), F.when(total_rows != 0, total_rows))


def quality_score(counts: DataFrame, rates: DataFrame) -> DataFrame:
    """One row: total rows, total violations (a record failing twice counts twice), passed, score."""
    long = _totals_frame(counts, rates)
    totals = long.agg(
        F.coalesce(F.sum(F.when(F.col("_rx_kind") == "rows", F.col("_rx_n"))), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("_rx_kind") == "violations", F.col("_rx_n"))), F.lit(0)).cast("bigint").alias("total_violations"),
    )
    return totals.select(
        "total_rows",
        "total_violations",
        (F.col("total_rows") - F.col("total_violations")).cast("bigint").alias("passed_rows"),
        _score(F.col("total_rows"), F.col("total_violations")).cast("double").alias("score"),
    )


def quality_report(tables: dict[str, DataFrame], checks: tuple[Check, ...] = CHECKS, report: bool = True) -> DataFrame:
    """Per-check rates with the overall totals and score on every row.

    The seven row counts are computed once (seven numbers reach the driver) and serve both the
    log and the totals. When ``report`` is set, the counts and the reason-code null rates are
    written to the ``rxlens.quality`` log, as a validation run reports them.
    """
    counts = {r["table_name"]: int(r["row_count"]) for r in row_counts(tables, with_total=False).collect()}
    total_rows = sum(counts.values())
    if report:
        log.setLevel(logging.INFO)
        if not log.hasHandlers():
            log.addHandler(logging.StreamHandler())
        for name, n in counts.items():
            log.info("rows %-12s %d", name, n)
        log.info("rows %-12s %d", "TOTAL", total_rows)
        nr = null_rates(tables["medications"]).first()
        log.info("medications without reason code: %s%% overall, %s%% of active fills",
                 nr["overall_rate"], nr["active_rate"])
    rates = check_rates(tables, checks)
    # Eleven check rows: a window over all of them is tiny by construction.
    total_violations = F.coalesce(F.sum("violations").over(Window.partitionBy()), F.lit(0)).cast("bigint")
    rows = F.lit(total_rows).cast("bigint")
    return rates.select(
        "check_name", "table_name", "category", "violations", "applicable", "rate",
        rows.alias("total_rows"),
        total_violations.alias("total_violations"),
        _score(rows, total_violations).cast("double").alias("score"),
    )


def validation_log(
    tables: dict[str, DataFrame], run_ts: dt.datetime | None = None, checks: tuple[Check, ...] = CHECKS
) -> DataFrame:
    """The issue log: every flagged record with a unique id and the run time on every row."""
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    return issues(tables, checks).select(
        F.monotonically_increasing_id().alias("id"),
        *ISSUE_COLUMNS,
        F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz").alias("detected_at"),
    )
