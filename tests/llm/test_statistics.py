"""Corpus statistics against plain SQL."""

from __future__ import annotations

import os

import duckdb
import pytest

from hazecast.llm.queries import corpus_statistics
from hazecast.llm.statistics import CORPUS_STATISTICS_SQL
from hazecast.llm.statistics import corpus_statistics as statistics_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_statistics_match_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    with duckdb.connect() as con:
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}/documents.parquet')")
        expected = con.execute(CORPUS_STATISTICS_SQL).fetchall()
    assert sorted(map(tuple, corpus_statistics(spark, path).collect()), key=str) == sorted(expected, key=str)


def test_missing_and_equal_texts(spark):
    schema = "doc_id long, text string, lang string, source string"
    rows = [(1, "é😀", "a", None), (2, "é😀", None, "s"), (3, None, "a", None), (4, None, "a", None), (5, "", "a", None), (6, "", "a", None), (7, "É😀", "A", "s")]
    found = statistics_of(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(None, "a", 5, 2, 1), ("s", None, 1, 2, 1), ("s", "A", 1, 2, 0)], key=str)
    assert statistics_of(spark.createDataFrame([], schema)).collect() == []
