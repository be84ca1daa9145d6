"""Each analysis with reference SQL must return the same rows as that SQL.

Runs on the small scale and on the folder of dirty tables (NULLs, repeated
rows, repeated keys, orphans, misspelt values).
"""

import pytest

from procurisk.operators import sql as reference_sql
from procurisk.plans import reports

from .oracle import assert_matches

NAMES = [n for n in reference_sql.available() if hasattr(reports, n)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    from .conftest import data_dir
    path = data_dir(folder)
    df = getattr(reports, name)(spark, path)
    assert_matches(df, path, reference_sql.load(name), tol=1e-6)
