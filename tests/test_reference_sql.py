"""Every batch job with reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from eventflow.plans import rides, series, signals, streams, text, topics
from eventflow.plans.sql import names, reference_sql
from tests.compare import duck, spark_vs_sql
from tests.conftest import data_dir

JOBS = {}
for module in (rides, topics, signals, series, text, streams):
    for name in dir(module):
        if not name.startswith("_"):
            JOBS.setdefault(name, getattr(module, name))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", names())
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = JOBS[name](spark, folder)
    spark_vs_sql(df, duck(folder), reference_sql(name))
