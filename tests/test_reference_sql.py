"""Every query with reference SQL returns exactly the rows DuckDB computes from the same
landing tables (as a bag, with the same columns)."""

from __future__ import annotations

import os

import pytest

from playstar import entrypoints
from playstar.plans import sql as reference
from tests.compare import duckdb_rows, same_bag

NAMES = [n for n in reference.available() if hasattr(entrypoints, n)]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], os.environ.get("REFERENCE_SF", "sf0.01"))
    got = getattr(entrypoints, name)(spark, folder)
    columns, expected = duckdb_rows(folder, reference.reference_sql(name))
    assert list(got.columns) == columns
    ok, message = same_bag([tuple(r) for r in got.collect()], expected)
    assert ok, message
