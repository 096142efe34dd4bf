"""Bronze: one lossless raw table per fleet."""

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.columns import FILE_MONTH, FILE_NAME, FLEET
from tripmart.config import STANDARD, RunConfig
from tripmart.errors import NotPublishedError
from tripmart.sources.files import LOADED, FileLoadResult, filter_loaded, open_files
from tripmart.sources.spines import create_local_table
from tripmart.sources.stacking import union_by_name, union
from tripmart.sources.views import bronze_view, is_published, publish, read_view

NOT_SELECTED = "not_selected"


def union_files_by_fleet(
    load_results: Iterable[FileLoadResult],
) -> dict[str, DataFrame]:
    """Union each fleet's loaded files into one table, omitting fleets with no loaded files."""
    dfs_by_fleet = defaultdict(list)
    for result in filter_loaded(load_results):
        dfs_by_fleet[result.file.fleet].append(result.rows)
    return {fleet: union_by_name(dfs) for fleet, dfs in dfs_by_fleet.items()}


def publish_bronze(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> list[FileLoadResult]:
    """Publish each fleet's Bronze table and return the load result of every selected file.

    If a fleet has no readable files, its existing view is dropped so Silver cannot read stale data.
    """
    load_results = open_files(spark, source, config.selected_files)
    tables = union_files_by_fleet(load_results)
    for fleet in config.fleets:
        if fleet in tables:
            publish(tables[fleet], bronze_view(fleet))
        else:
            spark.catalog.dropTempView(bronze_view(fleet))
    return load_results


def read_published_bronze(
    spark: SparkSession, config: RunConfig = STANDARD
) -> dict[str, DataFrame]:
    """Read the published Bronze views, keyed by fleet, omitting fleets that have none."""
    views = {fleet: bronze_view(fleet) for fleet in config.fleets}
    tables = {
        fleet: spark.table(view)
        for fleet, view in views.items()
        if is_published(spark, view)
    }
    if not tables:
        raise NotPublishedError(
            f"none of {list(views.values())} is published; run Bronze first"
        )
    return tables


def count_rows(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return the name and `row_count` of each non-empty table, without reading any columns."""
    names_df = union(
        df.select(F.lit(name).alias(name_col)) for name, df in tables.items()
    )
    return names_df.groupBy(name_col).agg(F.count("*").alias("row_count"))


def build_file_status(
    spark: SparkSession, load_results: list[FileLoadResult]
) -> DataFrame:
    """Return one row per file with its status and, if loaded, its row and column counts."""
    column_counts = {r.file: len(r.rows.columns) for r in filter_loaded(load_results)}
    files_df = create_local_table(
        spark,
        [
            (
                r.file.name,
                r.file.fleet,
                r.file.month,
                r.status,
                column_counts.get(r.file),
            )
            for r in load_results
        ],
        f"{FILE_NAME} string, {FLEET} string, {FILE_MONTH} int, status string, column_count int",
    )
    counts_df = count_rows(
        {r.file.name: r.rows for r in filter_loaded(load_results)}, FILE_NAME
    )
    row_count = F.when(F.col("status") == LOADED, F.zeroifnull("row_count"))
    # The counts are small enough to broadcast: one row per file.
    return files_df.join(F.broadcast(counts_df), FILE_NAME, "left").select(
        FILE_NAME,
        FLEET,
        FILE_MONTH,
        "status",
        row_count.alias("row_count"),
        "column_count",
    )


def bronze_ingest(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Publish Bronze and return each candidate file's status, size and Bronze table size."""
    results = publish_bronze(spark, source, config)
    unselected = set(config.candidate_files) - set(config.selected_files)
    status_df = build_file_status(
        spark, results + [FileLoadResult(f, NOT_SELECTED) for f in unselected]
    )
    tables = read_published_bronze(spark, config)
    column_counts = F.map_from_arrays(
        F.lit(list(tables)), F.lit([len(df.columns) for df in tables.values()])
    )
    is_loaded = F.col("status") == LOADED
    return status_df.withColumns(
        {
            "bronze_rows": F.when(
                is_loaded, F.sum("row_count").over(Window.partitionBy(FLEET))
            ),
            "bronze_columns": F.when(is_loaded, column_counts[F.col(FLEET)]),
        }
    )


def bronze_yellow_trips(
    spark: SparkSession, source: str, config: RunConfig = STANDARD
) -> DataFrame:
    """Publish and return the yellow fleet's Bronze table, with all raw rows unchanged."""
    publish_bronze(spark, source, config.for_fleets(["yellow"]))
    return read_view(spark, bronze_view("yellow"))
