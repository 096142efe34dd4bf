"""Open monthly Parquet files, each with its own schema, and report those that cannot be opened."""

import logging
import re
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tripmart.config import MonthlyFile
from tripmart.errors import DamagedFileError, NoReadableFileError
from tripmart.sources.filesystem import Folder
from tripmart.sources.stacking import union_by_name

log = logging.getLogger(__name__)

LOADED = "loaded"
MISSING = "missing"
UNREADABLE = "unreadable"

# Spark error conditions caused by the file itself, plus Parquet's corrupt footer error. Any other
# failure, such as a lost executor or connection, must fail the run and not count as corruption.
_FILE_ERROR_PATTERN = re.compile(
    r"(CANNOT_READ_FILE_FOOTER|UNABLE_TO_INFER_SCHEMA"
    r"|COLUMN_ALREADY_EXISTS|PARQUET_TYPE_[A-Z_]+|TProtocolException)[\]:] *(.*)"
)
_SCHEMA_CONFLICT_PATTERN = re.compile("CANNOT_MERGE_SCHEMAS|COLUMN_ALREADY_EXISTS")
_READ_ERROR_PATTERN = re.compile(
    r"FAILED_READ_FILE[\w.]*\] Encountered error while reading file (\S+)\."
)
_FILE_OPEN_THREADS = 8

# Part file paths, keyed by each part's name, size and modification time.
Parts = dict[str, str]


@dataclass(frozen=True)
class Scan:
    """Part files or directories that can be read in a single Parquet scan."""

    paths: tuple[str, ...]
    rows: DataFrame


@dataclass(frozen=True)
class FileLoadResult:
    """The result of loading one file: its `rows` if loaded, or the `cause` if skipped.

    The rows come from multiple `scans` if the part files have conflicting column types.
    """

    file: MonthlyFile
    status: str
    scans: tuple[Scan, ...] = ()
    rows: DataFrame | None = None
    cause: str | None = None

    @property
    def is_damaged(self) -> bool:
        """Whether the file is unreadable, excluding directories that have no part files yet."""
        return self.status == UNREADABLE and not self.cause.startswith(
            "UNABLE_TO_INFER_SCHEMA"
        )


def open_files(
    spark: SparkSession, source: str, files: Sequence[MonthlyFile]
) -> list[FileLoadResult]:
    """Open all files, log a warning for each one skipped, and raise if none can be loaded.

    Each is a Parquet file or a directory of part files. Only footers are read here, in parallel.
    """
    landing = Folder(spark, source)
    with ThreadPoolExecutor(_FILE_OPEN_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(_open), spark, landing, file)
            for file in files
        ]
        results = [future.result() for future in futures]
    skip_messages = [
        f"{r.file.name} is {r.status}: {r.cause}" for r in results if r.status != LOADED
    ]
    for message in skip_messages:
        log.warning("Skipped a file. %s", message)
    if len(skip_messages) == len(results):
        raise NoReadableFileError(
            f"no selected file in {source} can be read. " + "; ".join(skip_messages)
        )
    return results


def filter_loaded(results: Iterable[FileLoadResult]) -> list[FileLoadResult]:
    return [result for result in results if result.status == LOADED]


def list_existing_files(
    spark: SparkSession, source: str, files: Iterable[MonthlyFile]
) -> list[MonthlyFile]:
    """Return the `files` that exist in `source`, whether or not they are readable."""
    landing = Folder(spark, source)
    return [file for file in files if _locate_file(landing, file)]


def resolve_file_name(
    spark: SparkSession, source: str, file: MonthlyFile
) -> str | None:
    """Return the file's actual name in `source`, or None if it is missing."""
    return _locate_file(Folder(spark, source), file)


def list_parts(
    spark: SparkSession, source: str, files: Iterable[MonthlyFile]
) -> dict[MonthlyFile, Parts]:
    """List each file's part files without opening them. Files with no parts are omitted."""
    landing, parts_by_file = Folder(spark, source), {}
    for file in files:
        name = _locate_file(landing, file)
        for part, size, mtime in landing.data_files(name) if name else ():
            parts_by_file.setdefault(file, {})[f"{part} {size} {mtime}"] = landing.path(
                part
            )
    return parts_by_file


def open_parts(
    spark: SparkSession, file: MonthlyFile, paths: Sequence[str]
) -> FileLoadResult:
    """Open the given part files. One corrupt part marks the whole result as unreadable."""
    try:
        scans = _plan_scans(spark, paths)
    except (PySparkException, Py4JJavaError) as error:
        error_match = _FILE_ERROR_PATTERN.search(str(error))
        if error_match is None:
            raise
        return FileLoadResult(file, UNREADABLE, cause=": ".join(error_match.groups()))
    df = (
        scans[0].rows
        if len(scans) == 1
        else union_by_name([scan.rows for scan in scans])
    )
    return FileLoadResult(file, LOADED, tuple(scans), df)


@contextmanager
def naming_damaged_files() -> Iterator[None]:
    """Re-raise decoding errors, which only surface when rows are read, as `DamagedFileError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        error_match = _READ_ERROR_PATTERN.search(str(error))
        if error_match is None:
            raise
        raise DamagedFileError(
            f"the rows of {error_match[1]} cannot be read"
        ) from error


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from the same directory as the monthly files."""
    return spark.read.parquet(Folder(spark, source).path(name))


def _locate_file(landing: Folder, file: MonthlyFile) -> str | None:
    return next(filter(landing.exists, file.spellings), None)


def _open(spark: SparkSession, landing: Folder, file: MonthlyFile) -> FileLoadResult:
    name = _locate_file(landing, file)
    if name is None:
        return FileLoadResult(file, MISSING, cause=f"not found in {landing.location}")
    return open_parts(spark, file, [landing.path(name)])


def _plan_scans(spark: SparkSession, paths: Sequence[str]) -> list[Scan]:
    """Plan one scan per schema, recursively bisecting part files whose schemas cannot be merged."""
    try:
        # mergeSchema makes executors read every footer, so corrupt part files are detected early.
        return [Scan(tuple(paths), spark.read.parquet(*paths, mergeSchema=True))]
    except (PySparkException, Py4JJavaError) as error:
        if not _SCHEMA_CONFLICT_PATTERN.search(str(error)):
            raise
        if len(paths) == 1:
            parent, _, name = paths[0].rpartition("/")
            paths = [
                f"{parent}/{part}"
                for part, *_ in Folder(spark, parent).data_files(name)
            ]
        if len(paths) == 1:
            raise
    paths, paths_by_schema = sorted(paths), {}
    for half in (paths[: len(paths) // 2], paths[len(paths) // 2 :]):
        for scan in _plan_scans(spark, half):
            paths_by_schema.setdefault(scan.rows.schema, []).extend(scan.paths)
    return [
        Scan(tuple(group), spark.read.schema(s).parquet(*group))
        for s, group in paths_by_schema.items()
    ]
