"""Every job with a DuckDB statement returns exactly the statement's rows."""

import os

import pytest

from confsmith.oracle import oracle_statements
from tests.compare import diff, has_job

STATEMENTS = {k: v for k, v in oracle_statements().items() if has_job(k)}
SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_duckdb(spark, data_root, name, scale):
    root = os.path.join(data_root, scale)
    problem = diff(spark, root, name, STATEMENTS[name])
    assert problem is None, problem
