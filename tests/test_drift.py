"""Drift between deliveries of a few rows made up for the test."""

from __future__ import annotations

import pytest

from rxlens.plans.drift import delivery_drift, delivery_profile


def test_shifted_texts_numbers_and_missing_values(spark):
    def profile(rows):
        return delivery_profile(spark, {"readings": spark.createDataFrame(rows, "id string, code string, value string, type string, units string")})

    earlier = profile([("1", "h", "1", "numeric", "cm"), ("2", "h", "2.0", "numeric", "cm"), ("3", "h", "3", "numeric", "NA"), ("4", "h", "x", "numeric", None),
                       ("5", "t", "free", "text", "kg"), ("6", "gone", "1", "numeric", "")])
    new = profile([("1", "h", "2", "numeric", "cm"), ("2", "h", "4", "numeric", "m"), ("3", "t", "7", "Numeric", "m"), ("4", "w", "NaN", "numeric", "m")])
    got = {(r.column_name, r.code): tuple(r)[3:] for r in delivery_drift(earlier, new).collect()}
    assert got == {
        ("code", None): (0, 0, pytest.approx((4 / 6 - 2 / 4 + 1 / 4 - 1 / 6 + 1 / 6 + 1 / 4) / 2)),
        ("type", None): (0, 0, pytest.approx((5 / 6 - 3 / 4 + 1 / 6 + 1 / 4) / 2)),
        ("units", None): (0.5, 0, pytest.approx((2 / 3 - 1 / 4 + 1 / 3 + 3 / 4) / 2)),
        ("value", "h"): (0.25, 0, pytest.approx(0.5)),
        ("value", "gone"): (0, None, None),
        ("value", "w"): (None, 1, None),
    }
    nothing = delivery_drift(profile([]), profile([])).collect()
    assert {tuple(r)[1:] for r in nothing} == {(c, None, None, None, None) for c in ("code", "type", "units")}
    same = delivery_drift(earlier, earlier).collect()
    assert all(r["shift"] == 0 for r in same)
