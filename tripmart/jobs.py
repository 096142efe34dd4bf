"""Job registry. Each job takes a SparkSession and the monthly input folder, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tripmart.analyses import (
    charges,
    demand,
    durations,
    estimates,
    mart_figures,
    revenue,
    tariffs,
    zones,
)
from tripmart.audits import (
    amounts,
    completeness,
    drift,
    duplicates,
    gate,
    lineage,
    losses,
    origins,
    profile,
    reconciliation,
    schemas,
)
from tripmart.models import anomalies, demand_patterns, parties, prices, travel_time
from tripmart.plans import (
    bronze,
    gold,
    incremental,
    marts,
    medallion,
    quarantine,
    reissue,
    reports,
    silver,
    stored,
    sync,
    text_feed,
)
from tripmart.streaming import live_layers, live_marts

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Layers, marts and reports": (
        medallion.medallion_full_run,
        medallion.configured_period_run,
        bronze.bronze_ingest,
        bronze.bronze_yellow_trips,
        silver.silver_trips,
        silver.delivery_report,
        gold.gold_trips,
        marts.monthly_revenue,
        marts.hourly_passengers,
        marts.mart_export,
        reports.mart_preview,
        reports.monthly_revenue_report,
        reports.hourly_passengers_report,
        text_feed.text_trips_conform,
        text_feed.text_cast_failures,
    ),
    "Stored layers and their upkeep": (
        stored.resumable_run,
        stored.layers_partitioned_write,
        quarantine.rejected_trips_quarantine,
        quarantine.quarantine_replay,
        incremental.silver_incremental_merge,
        incremental.monthly_revenue_upsert,
        incremental.skipped_file_backfill,
        reissue.reissued_file_merge,
        reissue.reissued_file_restatement,
        sync.landing_folder_sync,
    ),
    "Audits": (
        losses.quality_audit,
        losses.stage_counts,
        losses.audit_log_lines,
        losses.rule_overlap,
        losses.gold_exclusion_audit,
        gate.delivery_quality_gate,
        reconciliation.layer_reconciliation,
        lineage.mart_lineage,
        schemas.schema_drift_report,
        drift.monthly_value_drift,
        profile.column_profile,
        duplicates.duplicate_groups,
        duplicates.full_row_dedup_audit,
        duplicates.resent_trip_clusters,
        completeness.late_rows_by_file,
        completeness.vendor_feed_gaps,
        amounts.fare_reconciliation,
        amounts.amount_outliers,
        origins.zone_lookup_coverage,
        origins.for_hire_base_quality,
    ),
    "Analyses": (
        mart_figures.month_over_month,
        mart_figures.mart_spread,
        mart_figures.peak_and_trough_hours,
        mart_figures.mart_confidence_intervals,
        mart_figures.metric_filter_sensitivity,
        revenue.monthly_distance,
        revenue.revenue_change_decomposition,
        revenue.net_monthly_revenue,
        revenue.clipped_monthly_revenue,
        revenue.daily_revenue_trend,
        revenue.hourly_revenue,
        revenue.fleet_hourly_amount,
        charges.revenue_components,
        charges.tips_by_payment_method,
        tariffs.matched_ride_prices,
        demand.trip_cube,
        demand.day_period_summary,
        demand.party_size_by_hour,
        demand.fleet_hourly_demand,
        demand.weekday_hour_profile,
        durations.trip_duration_percentiles,
        durations.ride_app_wait_times,
        durations.peak_concurrent_trips,
        zones.top_zones_by_month,
        zones.borough_flows,
        zones.zone_flow_rank,
        estimates.approx_amount_quantiles,
        estimates.approx_distinct_trips,
        estimates.approx_frequent_routes,
        estimates.sampled_monthly_revenue,
    ),
    "Models": (
        prices.monthly_price_regression,
        parties.group_ride_model,
        parties.all_fleet_passenger_estimate,
        travel_time.trip_duration_model,
        demand_patterns.hourly_demand_forecast,
        demand_patterns.zone_demand_clusters,
        anomalies.trip_anomaly_scores,
    ),
    "Streams": (
        live_layers.stream_bronze_landing,
        live_layers.stream_silver_trips,
        live_layers.stream_quality_audit,
        live_layers.stream_refund_matching,
        live_marts.stream_monthly_revenue,
        live_marts.stream_hourly_passengers,
        live_marts.stream_zone_demand,
    ),
}

JOBS = {job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs}
