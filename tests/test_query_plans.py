"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from tripmart.analyses.estimates import approx_frequent_routes, sampled_monthly_revenue
from tripmart.analyses.zones import top_zones_by_month
from tripmart.audits.amounts import fare_reconciliation
from tripmart.audits.losses import quality_audit
from tripmart.columns import PICKUP, TRIP_SCHEMA
from tripmart.plans.marts import hourly_passengers, monthly_revenue
from tripmart.plans.medallion import run_medallion
from tripmart.plans.quarantine import rejected_trips_quarantine
from tripmart.plans.stored import layers_partitioned_write
from tripmart.sources import workspace


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_trip_shuffles(plan_text):
    return len(re.findall(rf"hashpartitioning\({PICKUP}", plan_text))


def test_revenue_mart_prunes_columns_and_shuffles_trips_once(
    spark, sample_source, plan
):
    mart_df = monthly_revenue(spark, sample_source)
    plan_text = plan(mart_df)
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    assert [set(re.findall(r"(\w+):", schema)) for schema in read_schemas] == [
        set(TRIP_SCHEMA)
    ] * 2
    assert f"GreaterThanOrEqual({PICKUP},2023-01-01" in plan_text
    assert count_trip_shuffles(plan_text) == 1
    assert all("yellow" in file for file in mart_df.inputFiles())


def test_passenger_mart_skips_fleets_without_measures(spark, sample_source):
    files = hourly_passengers(spark, sample_source).inputFiles()
    assert len(files) == 6 and not any("fhv" in file for file in files)


def test_quality_audit_shuffles_trips_once_across_all_fleets(
    spark, sample_source, plan
):
    assert count_trip_shuffles(plan(quality_audit(spark, sample_source))) == 1


def test_pipeline_materializes_silver_and_reports_do_not_rescan_trips(
    new_session, sample_source, plan
):
    run = run_medallion(new_session, sample_source)
    assert not any("tripdata" in file for file in run.silver.inputFiles())
    assert set(run.gold.inputFiles()) == set(run.silver.inputFiles())
    for df in (run.audit, *run.marts.values(), *run.reports.values()):
        assert df.inputFiles() == []
    for mart in run.marts:
        partition_filter_pattern = (
            rf"PartitionFilters: .*{mart.slice_column}#\d+ = {mart.slice_value}"
        )
        assert re.search(partition_filter_pattern, plan(mart.totals(run.gold)))


def test_fare_reconciliation_does_not_shuffle(spark, sample_source, plan):
    assert "Exchange" not in plan(fare_reconciliation(spark, sample_source))


def test_sampling_runs_before_shuffle(spark, sample_source, plan):
    plan_text = plan(sampled_monthly_revenue(spark, sample_source))
    assert plan_text.rindex("xxhash64") < plan_text.index("hashpartitioning")


def test_top_zones_uses_partial_window_group_limit(spark, sample_source, plan):
    assert re.search(
        r"row_number\(\), 11, Partial", plan(top_zones_by_month(spark, sample_source))
    )


def test_route_counts_and_total_reuse_exchange(spark, sample_source, plan):
    routes_df = approx_frequent_routes(spark, sample_source)
    routes_df.collect()
    assert "ReusedExchange" in plan(routes_df)


def test_lookup_table_is_broadcast_only_within_row_limit(
    new_session, monkeypatch, plan
):
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(workspace, "BROADCAST_ROW_LIMIT", 10)
    df = new_session.range(100)
    for row_count, expect_broadcast in ((10, True), (11, False)):
        joined_df = df.join(
            workspace.prepare_lookup_table(new_session.range(row_count), "ids"), "id"
        )
        assert ("BroadcastHashJoin" in plan(joined_df)) == expect_broadcast
