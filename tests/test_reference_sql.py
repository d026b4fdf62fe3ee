"""Every job with a reference SQL statement returns exactly the rows that statement states.

The statements live beside the jobs as ``<JOB>_SQL`` constants and run in DuckDB over the same
Parquet tables. Both the regular tables and the small odd copy (NULLs, repeated rows, repeated
keys) are checked.
"""

from __future__ import annotations

import os

import pytest

from table_compare import assert_same_rows, data_root
from marginline.plans import box_score, forecasting, form, store_jobs, upcoming

MODULES = [box_score, form, forecasting, store_jobs, upcoming]
CASES = [
    (m, name[: -len("_SQL")].lower())
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(m, name[: -len("_SQL")].lower())
]


def folders() -> list[str]:
    root = data_root()
    out = [f"{root}/sf0.01"]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("data_dir", folders(), ids=os.path.basename)
@pytest.mark.parametrize("module,job", CASES, ids=[j for _, j in CASES])
def test_job_matches_reference_sql(spark, module, job, data_dir):
    df = getattr(module, job)(spark, data_dir)
    assert_same_rows(df, getattr(module, f"{job.upper()}_SQL"), data_dir)
