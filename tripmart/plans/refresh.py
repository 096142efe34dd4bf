"""Refresh the published tables repeatedly in a long-running session."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tripmart.columns import FLEET
from tripmart.config import STANDARD, RunConfig
from tripmart.errors import TripmartError
from tripmart.plans.medallion import run_medallion
from tripmart.sources.spines import create_local_table
from tripmart.sources.views import (
    GOLD_VIEW,
    SILVER_VIEW,
    is_published,
    get_view_dependency_names,
)
from tripmart.sources.workspace import get_persisted_names

log = logging.getLogger(__name__)

_REFRESH_LOG_SCHEMA = (
    f"run_no int, {FLEET} string, outcome string, "
    "silver_rows bigint, gold_rows bigint, leftover_results int"
)


def refresh_session(
    spark: SparkSession, sources: Iterable[str], config: RunConfig = STANDARD
) -> DataFrame:
    """Run the pipeline for each source in turn and return published row counts per run and fleet.

    A run that fails on its input files is logged and leaves the last good tables published.
    `leftover_results` counts the results cached or checkpointed during these runs that no published
    table depends on. A nonzero value indicates a resource leak.
    """
    persisted_before = get_persisted_names(spark)
    entries = []
    for run_no, source in enumerate(sources, start=1):
        try:
            run_medallion(spark, source, config)
            outcome = "published"
        except TripmartError as error:
            log.error("Run %d published nothing. %s", run_no, error)
            outcome = "failed"
        silver_counts, gold_counts = (
            _count_rows_by_fleet(spark, view) for view in (SILVER_VIEW, GOLD_VIEW)
        )
        leak_count = len(
            get_persisted_names(spark)
            - persisted_before
            - get_view_dependency_names(spark)
        )
        entries += [
            (
                run_no,
                fleet,
                outcome,
                silver_counts.get(fleet, 0),
                gold_counts.get(fleet, 0),
                leak_count,
            )
            for fleet in config.fleets
        ]
    return create_local_table(spark, entries, _REFRESH_LOG_SCHEMA)


def _count_rows_by_fleet(spark: SparkSession, view: str) -> dict[str, int]:
    if not is_published(spark, view):
        return {}
    return dict(spark.table(view).groupBy(FLEET).count().collect())
