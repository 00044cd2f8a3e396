"""Each query equals its plain-SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from hazecast.plans import  index, ingest
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sorted_export_keeps_order(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    actual = ingest.sorted_export(spark, data_dir).toPandas()
    expected = duck(ingest.SORTED_EXPORT_SQL, data_dir)
    assert_same_rows(actual, expected, ordered=True)
