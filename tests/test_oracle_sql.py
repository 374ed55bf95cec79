"""Each query with reference SQL returns the rows that SQL computes in DuckDB."""

from __future__ import annotations

import json

import pytest

from fleetlake.plans import building_blocks, lake_jobs, lake_queries, message_queries, oracles, stream_queries

from .conftest import data_dir, duck_for, table_sets
from .frames import assert_same_rows


def _job(name: str):
    for module in (lake_queries, message_queries, lake_jobs, stream_queries, building_blocks):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


CASES = [(name, ts) for name in sorted(oracles.all_sql()) for ts in table_sets()]


def _positions_as_numbers(pdf):
    """Location text compares by the numbers it holds, not its spelling."""
    for col in pdf.columns:
        if col == "location" or col.endswith("_location"):
            pdf[col] = pdf[col].map(_parsed)
    return pdf


def _parsed(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return text
    return tuple(value) if isinstance(value, list) else text


@pytest.mark.parametrize("name,table_set", CASES)
def test_query_matches_reference_sql(spark, name, table_set):
    folder = data_dir() / table_set
    actual = _job(name)(spark, str(folder)).toPandas()
    expected = duck_for(folder).execute(oracles.sql_for(name)).fetchdf()
    assert_same_rows(_positions_as_numbers(actual), _positions_as_numbers(expected))
