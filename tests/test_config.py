from datetime import date

import pytest

from tripmart.config import STANDARD, MonthlyFile, RunConfig
from tripmart.errors import ConfigError


def test_standard_run_selects_eight_of_twenty_files():
    assert len(STANDARD.candidate_files) == 20
    assert [(file.fleet, file.month) for file in STANDARD.selected_files] == [
        *(("yellow", month) for month in range(1, 6)),
        *((fleet, 5) for fleet in ("green", "fhv", "fhvhv")),
    ]


def test_file_selection_uses_configured_period_fleet_and_month():
    config = RunConfig(2024, 11, 12, ("yellow", "green"), "green", 11)
    assert (config.start, config.end) == (date(2024, 11, 1), date(2025, 1, 1))
    assert [file.name for file in config.selected_files] == [
        "yellow_tripdata_2024_11",
        "green_tripdata_2024_11",
        "green_tripdata_2024_12",
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {"last_month": 4},
        {"first_month": 0},
        {"last_month": 13},
        {"fleets": ()},
        {"fleets": ("green", "green")},
    ],
)
def test_invalid_settings_raise_config_error(settings):
    with pytest.raises(ConfigError):
        RunConfig(**settings)


def test_missing_revenue_fleet_raises_config_error():
    with pytest.raises(ConfigError, match="yellow"):
        RunConfig(fleets=("fhv",)).for_revenue()


def test_file_names_round_trip():
    file = MonthlyFile("yellow", 2023, 3, "reissue")
    assert {MonthlyFile.named(name) for name in (file.name, *file.spellings)} == {file}
    with pytest.raises(ConfigError):
        MonthlyFile.named("yellow_tripdata_2023_13")
