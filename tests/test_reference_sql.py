"""Every job that has reference SQL returns the same rows and columns as DuckDB does.

Rows are compared as multisets (sorting is tested separately), on the regular test tables
and on the small copy that holds nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from rxlens import jobs
from rxlens.plans.sql import available, reference_sql

from comparison import duck, rows_of

# Jobs whose input is built outside the library have their own tests.
NOT_HERE = {"csv_scan"}
NAMES = [n for n in available() if n not in NOT_HERE]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, name, folder):
    source = f"{data_root}/{folder}"
    job = getattr(jobs, name)
    got = job(spark, source)
    expected = duck(source).sql(reference_sql(name))
    assert got.columns == expected.columns
    assert rows_of(got.collect()) == rows_of(expected.fetchall())
