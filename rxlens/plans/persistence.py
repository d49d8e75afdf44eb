"""How long patients stay on a drug, and whether they stay on one longer than on another.

A treatment lasts until the first gap that is too long. Patients whose follow-up ends earlier count
as on treatment until then (survival analysis with censoring). Everything works on counts per drug
and day, of which there are no more than days in the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlens.plans.adherence import GAP_DAYS, ORAL_TABLET, ordered_fills

CODES_PER_BLOCK = 64


def treatments(meds: DataFrame, patients: DataFrame, gap_days: int = GAP_DAYS, form: str = ORAL_TABLET) -> DataFrame:
    """(patient_id, code, duration, discontinued) for every treatment.

    A treatment is a patient's fills of one code before the first gap above ``gap_days``. Follow-up ends
    with the last start of any medication, or with the patient's death. A treatment that ends more than
    ``gap_days`` before is discontinued; others last until their end or that of follow-up.
    """
    fills = ordered_fills(meds, form)
    lapse = F.when(F.col("gap_days") > gap_days, F.struct("start", "medication_id", "previous_stop"))
    series = fills.groupBy("patient_id", "code").agg(
        F.to_date(F.min("start")).alias("first_day"), F.min(lapse).alias("lapse"),
        F.max(F.struct("start", "medication_id", "stop")).alias("last"))
    people = patients.select(F.col("id").alias("patient_id"), "deathdate")
    last_day = meds.agg(F.to_date(F.max("start"))).scalar()
    followed = series.join(people, "patient_id", "left").select(
        "patient_id", "code", "first_day", F.least(last_day, "deathdate").alias("followed_to"),
        F.to_date(F.coalesce("lapse.previous_stop", "last.stop")).alias("ended"))
    discontinued = F.coalesce(F.datediff("followed_to", "ended") > gap_days, F.lit(False))
    until = F.least("ended", "followed_to")  # the end, for a discontinued treatment
    return followed.where(F.col("first_day") <= F.col("followed_to")).select(
        "patient_id", "code", F.greatest(F.datediff(until, "first_day"), F.lit(0)).alias("duration"), discontinued.alias("discontinued"))


def counts_at_risk(treated: DataFrame) -> DataFrame:
    """(code, day, at_risk, discontinued) for every duration that a treatment of the code has."""
    by_day = treated.groupBy("code", F.col("duration").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("discontinued").cast("long").alias("discontinued"))
    longer = Window.partitionBy("code").orderBy(F.desc("day"))
    return by_day.select("code", "day", F.sum("n").over(longer).alias("at_risk"), "discontinued")


def persistence(treated: DataFrame) -> DataFrame:
    """Per code and day with discontinued treatments: the share of treatments that go on beyond it."""
    ending = counts_at_risk(treated).where(F.col("discontinued") > 0)
    up_to = Window.partitionBy("code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    stay = F.product(1 - F.col("discontinued") / F.col("at_risk")).over(up_to)
    return ending.select("code", "day", "at_risk", "discontinued", stay.alias("share_on_treatment"))


def _curve(days: np.ndarray, at_risk: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """Treatments that last at least until each day of ``grid``."""
    return np.append(at_risk, 0)[np.searchsorted(days, grid)]


def compared(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...]) -> tuple[int, float, float | None]:
    """The log-rank test of two drugs, each given as rising days, numbers at risk and discontinued.

    Returns the discontinued treatments of the first, those expected if both were alike, and chi-square.
    """
    grid = np.union1d(a[0][a[2] > 0], b[0][b[2] > 0])
    risk_a, risk_b = _curve(a[0], a[1], grid), _curve(b[0], b[1], grid)
    ended = np.zeros(len(grid))
    for days, _, gone in (a, b):
        ended[np.searchsorted(grid, days[gone > 0])] += gone[gone > 0]
    n = (risk_a + risk_b).astype(float)
    expected = float((ended * risk_a / n).sum())
    spread = float((ended * risk_a * risk_b * (n - ended) / (n**2 * np.maximum(n - 1, 1))).sum())
    observed = int(a[2].sum())
    return observed, expected, (observed - expected) ** 2 / spread if spread else None


def persistence_comparison(treated: DataFrame, block: int = CODES_PER_BLOCK) -> DataFrame:
    """The log-rank test for every two codes with treatments, the smaller code first.

    Codes are dealt to blocks of about ``block``, and every two blocks meet in one task.
    """
    at_risk = counts_at_risk(treated)
    curves = at_risk.groupBy("code").agg(F.sort_array(F.collect_list(F.struct("day", "at_risk", "discontinued"))).alias("days"))
    blocks = F.floor(at_risk.select(F.countDistinct("code")).scalar() / block) + 1
    own = F.pmod(F.xxhash64("code"), blocks)
    placed = curves.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).select(
        "code", "days", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("code", "ascending")])  # byte order
        codes, own = group.column("code").to_pylist(), group.column("own").to_pylist()
        days = group.column("days").combine_chunks()
        parts = [tuple(days[k].values.field(f).to_numpy() for f in ("day", "at_risk", "discontinued")) for k in range(len(days))]
        apart = group.column("low")[0] != group.column("high")[0]
        rows = [(codes[i], codes[j], *compared(parts[i], parts[j]))
                for i in range(len(codes)) for j in range(i + 1, len(codes)) if not apart or own[i] != own[j]]
        types = {"code_a": pa.string(), "code_b": pa.string(), "discontinued_a": pa.int64(), "expected_a": pa.float64(), "chi_square": pa.float64()}
        return pa.table({name: pa.array([r[k] for r in rows], kind) for k, (name, kind) in enumerate(types.items())})

    return placed.groupBy("low", "high").applyInArrow(
        compare, "code_a string, code_b string, discontinued_a long, expected_a double, chi_square double")
