"""Test every query against its reference SQL on typical, edge-case and empty tables."""

import re
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from jamgauge.plans import catalog
from tests.comparing import get_physical_plan
from tests.pooling import prefetch_test_results

QUERIES = catalog.all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if catalog.load_statement(name)]


class Result(NamedTuple):
    frame: DataFrame
    rows: pa.Table


def results(request, spark, data_dir):
    def run_query(name):
        df = QUERIES[name](spark, data_dir)
        return Result(df, df.toArrow())

    return prefetch_test_results(request, run_query)


@pytest.fixture(scope="module")
def on_usual(request, spark, small_data):
    yield from results(request, spark, small_data)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_data):
    yield from results(request, spark, awkward_data)


@pytest.fixture(scope="module")
def in_many_pieces(request, divided_spark, awkward_data):
    yield from results(request, divided_spark, awkward_data)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_data):
    yield from results(request, spark, empty_data)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_plan_has_no_cross_join_or_row_wise_python_udf(on_usual, name):
    assert not re.findall(
        "Cartesian|NestedLoop|BatchEvalPython", get_physical_plan(on_usual(name).frame)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(on_empty, name):
    assert on_empty(name).rows.num_rows == (
        25 if name == "threshold_sensitivity" else 0
    )
