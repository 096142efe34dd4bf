"""Run configuration: the reporting period, fleets and corresponding monthly input files."""

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from tripmart.errors import ConfigError

FLEETS = ("yellow", "green", "fhv", "fhvhv")
# Only metered cabs report a vendor, a passenger count and a total amount.
METERED_FLEETS = ("yellow", "green")
FOR_HIRE_FLEET = "fhv"
RIDE_APP_FLEET = "fhvhv"


@dataclass(frozen=True)
class MonthlyFile:
    """A fleet's monthly source file. `issue` is "tripdata", or "reissue" for a corrected file."""

    fleet: str
    year: int
    month: int
    issue: str = "tripdata"

    @classmethod
    def named(cls, name: str) -> Self:
        """Parse a file name such as "green_tripdata_2023_04"."""
        match = re.fullmatch(
            r"(\w+)_([a-z]+)_(\d{4})[-_](0[1-9]|1[0-2])(?:\.parquet)?", name
        )
        if match is None:
            raise ConfigError(f"expected <fleet>_<issue>_<year>_<month>, got '{name}'")
        fleet, issue, year, month = match.groups()
        return cls(fleet, int(year), int(month), issue)

    @property
    def name(self) -> str:
        return f"{self.fleet}_{self.issue}_{self.year}_{self.month:02d}"

    @property
    def first_issue(self) -> Self:
        return replace(self, issue="tripdata")

    @property
    def spellings(self) -> tuple[str, str]:
        """The accepted file name variants, with year and month separated by "_" or "-"."""
        stem, month = self.name.rsplit("_", 1)
        return f"{stem}_{month}.parquet", f"{stem}-{month}.parquet"


@dataclass(frozen=True)
class RunConfig:
    """A reporting period within one year, the fleets to process and the filters for both marts."""

    year: int = 2023
    first_month: int = 1
    last_month: int = 5
    fleets: tuple[str, ...] = FLEETS
    revenue_fleet: str = "yellow"
    passenger_month: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.first_month <= self.passenger_month <= self.last_month <= 12:
            raise ConfigError(
                "expected 1 <= first_month <= passenger_month <= last_month <= 12"
            )
        if not self.fleets or len(set(self.fleets)) < len(self.fleets):
            raise ConfigError(
                f"expected one or more different fleets, got {self.fleets}"
            )

    @property
    def months(self) -> range:
        return range(self.first_month, self.last_month + 1)

    @property
    def start(self) -> date:
        """The start date of the period (inclusive)."""
        return date(self.year, self.first_month, 1)

    @property
    def end(self) -> date:
        """The end date of the period (exclusive)."""
        return date(self.year + self.last_month // 12, self.last_month % 12 + 1, 1)

    @property
    def period(self) -> str:
        return f"{self.start} to {self.end}"

    @property
    def candidate_files(self) -> list[MonthlyFile]:
        """One file for each fleet and month in the period."""
        return [
            MonthlyFile(fleet, self.year, m)
            for fleet in self.fleets
            for m in self.months
        ]

    @property
    def selected_files(self) -> list[MonthlyFile]:
        """The marts' input files: those matching the revenue fleet or the passenger month."""
        return [
            file
            for file in self.candidate_files
            if file.fleet == self.revenue_fleet or file.month == self.passenger_month
        ]

    def for_fleets(self, fleets: Iterable[str]) -> Self:
        """Return a copy restricted to the configured fleets that are also in `fleets`."""
        requested_fleets = set(fleets)
        matching_fleets = tuple(
            fleet for fleet in self.fleets if fleet in requested_fleets
        )
        if not matching_fleets:
            raise ConfigError(
                f"this job needs one of {sorted(requested_fleets)}; the run has {self.fleets}"
            )
        return replace(self, fleets=matching_fleets)

    def for_revenue(self) -> Self:
        return self.for_fleets([self.revenue_fleet])

    def for_metered(self) -> Self:
        return self.for_fleets([*METERED_FLEETS, self.revenue_fleet])


STANDARD = RunConfig()
