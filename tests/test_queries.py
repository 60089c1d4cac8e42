"""Test each exact query against its SQL definition or a brute-force implementation."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait

import pyarrow as pa
import pytest

from firstlook.catalog import discover_queries
from tests.support.compare import get_physical_plan, get_executed_plans

QUERIES = discover_queries()

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# These results may vary within documented bounds, which test_sketches and test_models check.
OPEN_QUERIES = {
    "approx_describe",
    "approx_distinct_counts",
    "approx_frequent_hosts",
    "approx_neighbourhood_prices",
    "crime_forecast",
    "learned_imputation",
    "listing_map_clusters",
    "map_point_sample",
    "price_model",
}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single query leaves most cores idle."""

    def run_query(name: str, dataset: str) -> tuple[pa.Table, str]:
        result_df = QUERIES[name](spark, data_dirs[dataset])
        return result_df.toArrow(), get_physical_plan(result_df)

    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module and "data" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


def test_executed_plans_have_no_unscalable_operators(spark, results, data_dirs):
    wait(results.values())
    QUERIES["stream_daily_totals"](spark, data_dirs["awkward"])
    operators = ("InsertIntoHadoopFsRelationCommand", *UNSCALABLE_OPERATORS)
    seen = {
        node for plan in get_executed_plans(spark) for node in operators if node in plan
    }
    assert seen == {operators[0]}


@pytest.mark.parametrize(
    ("name", "pushed_down"),
    [
        ("filter_equals", "EqualTo(neighbourhood,Quillmere)"),
        ("filtered_sum", "EqualTo(vano,2015)"),
        ("filter_on_date", "EqualTo(date,2020-07-20)"),
        ("filter_project", "EqualTo(location,World)"),
        ("rank_slice", "EqualTo(date,2020-07-20)"),
        ("drop_by_keys", "EqualTo(withdrawn,true)"),
        ("top_groups_by_mean", "ReadSchema: struct<neighbourhood:string,price:bigint>"),
        ("cleaning_audit", "ReadSchema: struct<new_deaths:double>"),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, data_dirs, name, pushed_down):
    assert pushed_down in get_physical_plan(QUERIES[name](spark, data_dirs["sample"]))


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
