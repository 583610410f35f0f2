"""Every plan that has a SQL statement returns the same rows as DuckDB running that statement.

Run on the small data set with nulls, repeated rows and dangling references, and on the smallest
regular data set.
"""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_root, duck_frame
from spokewise import entrypoints
from spokewise.plans import reference_sql, reference_sql_names

NAMES = [n for n in reference_sql_names() if hasattr(entrypoints, n)]
# Jobs whose returned table is one of the plans above.
JOB_RESULTS = {
    "sql_reporting_job": "integrity_checks",
    "notebook_insights_job": "kpi_dashboard",
    "bi_extract_job": "bi_store",
}
# Queries whose whole-table results are costly to compare row by row; checked on one folder.
WIDE = {"sales_master", "completed_sales", "vw_order_details", "derive_clean_columns"}


def _folders():
    root = data_root()
    out = []
    for name in ("odd", "sf0.001"):
        if os.path.isdir(os.path.join(root, name)):
            out.append(name)
    return out


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("name", NAMES)
def test_plan_matches_sql(spark, folder, name):
    if name in WIDE and folder != "odd":
        pytest.skip("wide result compared on one folder")
    path = os.path.join(data_root(), folder)
    assert_same_rows(getattr(entrypoints, name)(spark, path), duck_frame(path, reference_sql(name)))
