"""Track which parts of each monthly file have been loaded into stored Silver."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tripmart.config import MonthlyFile, RunConfig
from tripmart.sources.files import list_parts
from tripmart.sources.store import Change, Tables

_MANIFEST_KEY = "files"


@dataclass(frozen=True)
class LoadedFile:
    """A manifest entry: a monthly file's current version, reporting period and loaded parts."""

    file: MonthlyFile
    period: str
    parts: frozenset[str]


# Keyed by the original version of the file for each fleet and month.
Manifest = dict[MonthlyFile, LoadedFile]


def build_manifest(
    spark: SparkSession, source: str, files: Iterable[MonthlyFile], config: RunConfig
) -> Manifest:
    """Snapshot the files' current parts. Call before reading them so no unread part is recorded."""
    parts_by_file = list_parts(spark, source, files)
    return {
        file.first_issue: LoadedFile(file, config.period, frozenset(parts))
        for file, parts in parts_by_file.items()
    }


def read_manifest(store: Tables, table_name: str) -> Manifest:
    entries = (
        LoadedFile(MonthlyFile.named(name), period, frozenset(parts))
        for name, period, parts in store.notes(table_name).get(_MANIFEST_KEY, [])
    )
    return {entry.file.first_issue: entry for entry in entries}


def write_manifest(change: Change, table_name: str, manifest: Manifest) -> None:
    entries = (
        [entry.file.name, entry.period, sorted(entry.parts)]
        for entry in manifest.values()
    )
    change.note(table_name, _MANIFEST_KEY, sorted(entries))
