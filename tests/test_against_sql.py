"""Spark jobs against the reference SQL statements, on the small tables."""

import pytest

from venuescope import jobs
from venuescope.sql import STATED, statement

from .conftest import data_dir
from .oracle import duck, duck_rows, spark_rows

JOBS = {name: getattr(jobs, name) for name in STATED}


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", STATED)
def test_matches_sql(spark, con, small_dir, name):
    got = JOBS[name](spark, small_dir)
    columns = got.columns
    assert spark_rows(got, columns) == duck_rows(con, statement(name), columns)


@pytest.mark.parametrize("name", ["match_entities", "content_gate", "error_alerts", "running_counters"])
def test_matches_sql_odd_rows(spark, name):
    base = data_dir("sf0.001").rsplit("/", 1)[0] + "/odd"
    got = JOBS[name](spark, base)
    assert spark_rows(got, got.columns) == duck_rows(duck(base), statement(name), got.columns)
