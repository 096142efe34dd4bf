"""Streaming sources for monthly files. Data arrives as new files or new parts in a directory."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tripmart.columns import TIME_SCHEMA, TRIP_SCHEMA, Schema
from tripmart.config import MonthlyFile, RunConfig
from tripmart.errors import DamagedFileError
from tripmart.operators.rules import passes, silver_rules
from tripmart.sources.files import (
    LOADED,
    FileLoadResult,
    resolve_file_name,
    list_parts,
    filter_loaded,
    open_files,
)
from tripmart.sources.filesystem import Folder
from tripmart.sources.layouts import conform, source_fields
from tripmart.sources.stacking import resolve_union_types, union

# For each target type, the stored types that Spark's Parquet reader can widen to it.
_WIDENS_FROM = {
    "smallint": ("tinyint",),
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "float"),
}


@dataclass(frozen=True)
class Pacing:
    """Trigger settings for a streaming query.

    A micro-batch reads at most `files_per_batch` new parts per monthly file. With an `interval`
    such as "30 seconds" the job keeps running; otherwise it processes available data and stops.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = Pacing()


@dataclass
class SourceStreams:
    """Streaming sources for a run's selected files. `awaited` lists those not yet available."""

    spark: SparkSession
    source: str
    config: RunConfig
    pacing: Pacing
    awaited: list[MonthlyFile] = field(default_factory=list)

    def files(
        self, required_schema: Schema | None = None
    ) -> dict[MonthlyFile, DataFrame]:
        """Return one stream per file, with all its columns or those mapped to `required_schema`.

        Spark can only resume a query with its original sources, so a missing file gets an empty
        placeholder stream. A corrupt file fails the job, because an uncommitted batch may still
        need its other parts. A file that cannot be read as a stream also fails the job.
        """
        results = open_files(self.spark, self.source, self.config.selected_files)
        errors = [f"{r.file.name}: {r.cause}" for r in results if r.is_damaged]
        if errors:
            raise DamagedFileError("; ".join(errors))
        self.awaited = [result.file for result in results if result.status != LOADED]
        landing = Folder(self.spark, self.source)
        streams = {}
        for result in results:
            schema = _resolve_stream_schema(
                result if result.scans else filter_loaded(results)[0], required_schema
            )
            name = resolve_file_name(self.spark, self.source, result.file)
            reader = self.spark.readStream.schema(schema).options(
                maxFilesPerTrigger=self.pacing.files_per_batch,
                # By default Spark ignores files more than a week older than the newest one.
                maxFileAge="36500d",
            )
            # Unlike a plain path, a brace glob is allowed to match a single file or no files.
            pattern = f"{{{name if result.scans else '_awaited'}}}"
            streams[result.file] = reader.parquet(landing.path(pattern))
        return streams

    def rows(self, schema: Schema = TRIP_SCHEMA) -> DataFrame:
        """Conform the raw rows of all files to `schema` and union them into one stream."""
        streams = self.files(TIME_SCHEMA | schema).items()
        return union(conform(stream, file.fleet, schema) for file, stream in streams)

    def passing(self, schema: Schema = TRIP_SCHEMA) -> DataFrame:
        return self.rows(schema).filter(passes(silver_rules(self.config)))

    def has_new_file(self) -> bool:
        """Return whether a file that was missing when the streams were last built has arrived."""
        return bool(list_parts(self.spark, self.source, self.awaited))


def _resolve_stream_schema(
    result: FileLoadResult, required_schema: Schema | None
) -> StructType:
    """Return a read schema compatible with all parts of a file."""
    if len(result.scans) == 1:
        return result.rows.schema
    schemas = [scan.rows.schema for scan in result.scans]
    if required_schema:
        schemas = [
            StructType([f for n in required_schema for f in source_fields(s, n)])
            for s in schemas
        ]
    types = resolve_union_types(schemas)
    for column in (column for schema in schemas for column in schema):
        source_type = column.dataType.simpleString()
        target_type = types[column.name.lower()].simpleString()
        if source_type not in (target_type, *_WIDENS_FROM.get(target_type, ())):
            raise DamagedFileError(
                f"{result.file.name}: its parts differ in the type of {column.name}, and a "
                f"stream cannot read {source_type} as {target_type}; load this file with a batch job"
            )
    return StructType([StructField(name, dtype) for name, dtype in types.items()])
