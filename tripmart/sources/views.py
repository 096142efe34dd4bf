"""Temporary views that expose each layer's output to downstream layers and SQL users."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripmart.errors import NotPublishedError
from tripmart.sources.workspace import folder_name, release, retain, get_session_id

SILVER_VIEW = "vw_silver_taxi_consumption"
AUDIT_VIEW = "vw_silver_quality_audit"
GOLD_VIEW = "vw_gold_universal_trips"

# Keyed by session ID: the intermediate table each view owns, and the replaced tables whose
# release is deferred until the active `all_or_nothing` block exits.
_view_dependencies: dict[str, dict[str, DataFrame]] = {}
_replaced_tables: dict[str, list[DataFrame]] = {}


def bronze_view(fleet: str) -> str:
    return f"vw_bronze_{fleet}_trips"


def mart_view(mart: str) -> str:
    return f"vw_gold_{mart}"


def report_view(mart: str) -> str:
    return f"vw_report_{mart}"


def get_preview_view_name(mart: str) -> str:
    return f"vw_preview_{mart}"


def publish(df: DataFrame, name: str, owned: bool = False) -> DataFrame:
    """Create or replace a temporary view and return a DataFrame that reads from it.

    An intermediate table that is `owned` by the view is retained until the view is republished.
    """
    df.createOrReplaceTempView(name)
    session_id = get_session_id(df.sparkSession)
    previous_df = _view_dependencies.get(session_id, {}).pop(name, None)
    if owned:
        _view_dependencies.setdefault(session_id, {})[name] = retain(df)
    if previous_df is not None and session_id in _replaced_tables:
        _replaced_tables[session_id].append(previous_df)
    elif previous_df is not None:
        release(previous_df)
    return df.sparkSession.table(name)


@contextmanager
def all_or_nothing(spark: SparkSession, names: Iterable[str]) -> Iterator[None]:
    """Roll back the named views to their previous state if the block fails."""
    session_id = get_session_id(spark)
    previous_views = {
        name: spark.table(name) if is_published(spark, name) else None for name in names
    }
    previous_dependencies = dict(_view_dependencies.get(session_id, {}))
    pending_release = _replaced_tables[session_id] = []
    try:
        yield
    except BaseException:
        for name, df in previous_views.items():
            if df is None:
                spark.catalog.dropTempView(name)
            else:
                df.createOrReplaceTempView(name)
        pending_release += _view_dependencies.get(session_id, {}).values()
        _view_dependencies[session_id] = previous_dependencies
        raise
    finally:
        del _replaced_tables[session_id]
        release(
            *set(pending_release) - set(_view_dependencies.get(session_id, {}).values())
        )


def get_view_dependency_names(spark: SparkSession) -> set[str]:
    """Return the names of the intermediate tables that the session's views depend on."""
    return set(
        map(folder_name, _view_dependencies.get(get_session_id(spark), {}).values())
    )


def is_published(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def read_view(spark: SparkSession, name: str) -> DataFrame:
    if not is_published(spark, name):
        raise NotPublishedError(
            f"{name} is not published in this session; run its job first"
        )
    return spark.table(name)
