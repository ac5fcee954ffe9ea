"""Tests that compare the named queries with their reference SQL and check their physical plans."""

from __future__ import annotations

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from haulmetry.operators.skew import MIN_ROWS_SETTING, detect_hot_keys
from haulmetry.plans import reports
from haulmetry.plans.catalog import get_named_queries
from haulmetry.plans.sql import load_statement, list_statements
from haulmetry.session import default_settings
from haulmetry.sources.dataset import load
from tests.compare import assert_same_rows, run_sql

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_statements()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_selected_queries(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> dict[str, Future]:
    """Return a (plan, rows) future per query the selected tests need. Small queries mostly wait, so they run concurrently."""

    def run_query(name: str) -> tuple[str, pa.Table]:
        result_df = QUERIES[name](spark, data_dir)
        return get_executed_plan(result_df), result_df.toArrow()

    dependent_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in (test.callspec.params["name"] for test in dependent_tests)
        }


@pytest.fixture(scope="module")
def ordinary_results(request, spark, data_root) -> dict[str, Future]:
    return run_selected_queries(request, spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir) -> dict[str, Future]:
    with default_settings(spark, {MIN_ROWS_SETTING: "3"}):
        return run_selected_queries(request, spark, awkward_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(ordinary_results, data_root, name):
    plan, rows = ordinary_results[name].result()
    assert rows.num_rows > 0
    assert_same_rows(rows, run_sql(load_statement(name), f"{data_root}/sf0.01"))
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_edge_cases_with_hot_key_splitting(
    awkward_results, awkward_dir, name
):
    _, rows = awkward_results[name].result()
    assert_same_rows(rows, run_sql(load_statement(name), awkward_dir))


def test_speed_filter_and_projection_are_pushed_down(spark, data_root):
    plan = get_executed_plan(reports.speeding_readings(spark, f"{data_root}/sf0.001"))
    assert "GreaterThan(engine_speed,80.0)" in plan
    assert "fuel_consumed" not in plan


def test_filters_on_decoded_fields_do_not_reparse_json(spark, data_root):
    plan = get_executed_plan(
        reports.topic_history_reconciliation(spark, f"{data_root}/sf0.001")
    )
    assert plan.count("from_json") == 1


def test_chained_windows_share_one_shuffle(spark, data_root):
    assert (
        get_executed_plan(
            reports.lifetime_odometer(spark, f"{data_root}/sf0.001")
        ).count("Exchange")
        == 1
    )


def test_top_speeders_applies_partial_limit_before_shuffle(spark, data_root):
    assert "10, Partial" in get_executed_plan(
        reports.top_speeders_daily(spark, f"{data_root}/sf0.001")
    )


@pytest.mark.parametrize(
    ("name", "table", "scans", "shuffles"),
    [
        ("running_trip_totals", "trip_steps", 1, 3),
        ("lifetime_odometer", "truck_history", 1, 5),
        ("smoothed_speed", "truck_history", 1, 7),
        ("out_of_order_messages", "truck_messages", 1, 3),
        ("measure_correlation_matrix", "truck_history", 2, 3),
    ],
)
def test_hot_key_splitting_does_not_rescan_input(
    spark, data_root, name, table, scans, shuffles
):
    with default_settings(spark, {MIN_ROWS_SETTING: "3"}):
        result_df = QUERIES[name](spark, f"{data_root}/sf0.01")
        result_df.toArrow()
    final_plan = get_executed_plan(result_df).partition("== Initial Plan ==")[0]
    assert "BroadcastHashJoin" in final_plan
    assert 0 < len(re.findall(rf"FileScan .*{table}\.parquet", final_plan)) <= scans
    assert len(re.findall("- Exchange ", final_plan)) <= shuffles


def test_step_deduplication_reuses_window_shuffle(spark, data_root):
    assert (
        get_executed_plan(
            reports.running_trip_totals(spark, f"{data_root}/sf0.001")
        ).count("Exchange")
        == 1
    )


def test_hot_key_predicate_is_pushed_down(spark, data_root, tiny_segments):
    history_df = load(spark, f"{data_root}/sf0.01", "truck_history")
    hot_key_df = history_df.filter(detect_hot_keys(history_df, ["truck_id"]))
    assert re.search(
        r"PushedFilters: .*(In|EqualTo)\(truck_id", get_executed_plan(hot_key_df)
    )
