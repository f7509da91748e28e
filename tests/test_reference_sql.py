"""Every dataset with a reference SQL statement equals it on the test extracts."""

import pytest

from souk.plans import jobs
from souk.plans.sql import DATASET_SQL
from tests.compare import compare, duck
from tests.conftest import data_dir

# A regular extract, and one full of NULLs, repeated rows and repeated keys.
SCALES = ("sf0.01", "odd")
_CONNECTIONS = {}


def _con(scale):
    if scale not in _CONNECTIONS:
        _CONNECTIONS[scale] = duck(data_dir(scale))
    return _CONNECTIONS[scale]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(DATASET_SQL))
def test_dataset_matches_sql(spark, name, scale):
    df = getattr(jobs, name)(spark, data_dir(scale))
    problems = compare(df, _con(scale), DATASET_SQL[name])
    assert not problems, "\n".join(problems)
