"""Every job runs over the odd extract (NULLs, repeated rows, repeated keys)."""

import inspect

import pytest
from pyspark.sql import DataFrame

from souk.plans import jobs
from tests.conftest import data_dir

JOBS = sorted(
    n for n, f in vars(jobs).items()
    if inspect.isfunction(f) and f.__module__ == jobs.__name__ and n != "model"
    and list(inspect.signature(f).parameters) == ["spark", "extract_dir"]
    and f.__annotations__.get("return") in ("DataFrame", DataFrame)
)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_rows(spark, name):
    df = getattr(jobs, name)(spark, data_dir("odd"))
    rows = df.collect()
    assert isinstance(rows, list)
