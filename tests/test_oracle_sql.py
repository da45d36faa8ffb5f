"""Each query with SQL in the library returns the same rows as that SQL run by DuckDB over the same
tables, at scale 0.01 and on the small folder of odd rows (nulls, repeats, dirty keys)."""

from __future__ import annotations

from pathlib import Path

import pytest

from compare import assert_same_rows
from conftest import duck_for
from farebox.plans import registry

SQL_DIR = Path(registry.__file__).parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(name, spark, sf001, duck001):
    job = registry.JOBS[name]
    actual = job(spark, sf001).toPandas()
    expected = duck001.execute((SQL_DIR / f"{name}.sql").read_text()).df()
    assert_same_rows(actual, expected, name)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql_on_odd_rows(name, spark, odd_dir, duck_odd):
    job = registry.JOBS[name]
    actual = job(spark, odd_dir).toPandas()
    expected = duck_odd.execute((SQL_DIR / f"{name}.sql").read_text()).df()
    assert_same_rows(actual, expected, name)


_TYPES = {"bigint": "BIGINT", "double": "DOUBLE", "string": "VARCHAR", "boolean": "BOOLEAN",
          "timestamp_ntz": "TIMESTAMP", "date": "DATE", "array<string>": "VARCHAR[]",
          "map<string,bigint>": "MAP(VARCHAR, BIGINT)"}


@pytest.fixture(scope="module")
def duck_small(sf0001):
    return duck_for(sf0001)


@pytest.mark.parametrize("name", NAMES)
def test_sql_column_types_match(name, spark, sf0001, duck_small):
    spark_types = [(f.name, _TYPES[f.dataType.simpleString()]) for f in registry.JOBS[name](spark, sf0001).schema.fields]
    rel = duck_small.sql((SQL_DIR / f"{name}.sql").read_text())
    duck_types = [(c, str(t)) for c, t in zip(rel.columns, rel.types)]
    assert spark_types == duck_types
