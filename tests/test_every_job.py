"""End-to-end tests for all jobs on sample, edge-case, empty and extreme-value datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql, assert_same_table, run_sql
from tests.deliveries import write_extreme_value_dataset, write_schema_variant
from tripmart.analyses import sql as analyses_sql
from tripmart.audits import sql as audits_sql
from tripmart.jobs import JOBS
from tripmart.plans import sql as plans_sql
from tripmart.streaming import sql as streaming_sql

REFERENCE_SQL_BY_JOB = {
    name.removesuffix("_SQL").lower(): sql
    for module in (plans_sql, audits_sql, analyses_sql, streaming_sql)
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
}
# These jobs expose the source files' raw column names or types in their output.
RAW_SCHEMA_JOBS = ("bronze_yellow_trips", "column_profile", "schema_drift_report")


@pytest.fixture(scope="module")
def restyled_source(tmp_path_factory, odd_source):
    return write_schema_variant(tmp_path_factory.mktemp("restyled"), odd_source)


@pytest.fixture(scope="module")
def absurd_source(tmp_path_factory):
    return write_extreme_value_dataset(tmp_path_factory.mktemp("absurd"))


@pytest.fixture(scope="module")
def runs(spark, request):
    """Run the selected tests' jobs concurrently to save time, and return their futures."""

    def run_job(job, source):
        return JOBS[job](spark.newSession(), source).toArrow()

    test_params = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (job, source_fixture): pool.submit(
                run_job, job, request.getfixturevalue(source_fixture)
            )
            for job, source_fixture in (
                (params["job"], params["files"]) for params in test_params
            )
        }


@pytest.mark.parametrize("files", ["sample_source", "odd_source", "empty_source"])
@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(runs, request, job, files):
    expected = run_sql(REFERENCE_SQL_BY_JOB[job], request.getfixturevalue(files))
    assert_same_table(runs[job, files].result(), expected)


@pytest.mark.parametrize("files", ["restyled_source"])
@pytest.mark.parametrize(
    "job", [job for job in REFERENCE_SQL_BY_JOB if job not in RAW_SCHEMA_JOBS]
)
def test_results_are_unaffected_by_source_naming_and_storage_types(
    runs, odd_source, job, files
):
    assert_same_table(
        runs[job, files].result(), run_sql(REFERENCE_SQL_BY_JOB[job], odd_source)
    )


@pytest.mark.parametrize("files", ["absurd_source"])
@pytest.mark.parametrize("job", JOBS)
def test_extreme_values_do_not_cause_overflow_or_division_by_zero(runs, job, files):
    assert runs[job, files].result().num_rows > 0


@pytest.mark.parametrize(
    "job",
    [
        "silver_trips",
        "monthly_revenue_report",
        "text_trips_conform",
        "fare_reconciliation",
    ],
)
def test_results_are_unaffected_by_session_config(new_session, odd_source, job):
    new_session.conf.set("spark.sql.ansi.enabled", "false")
    new_session.conf.set("spark.sql.adaptive.enabled", "false")
    new_session.conf.set("spark.sql.caseSensitive", "true")
    new_session.conf.set("spark.sql.parser.escapedStringLiterals", "true")
    new_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert_matches_sql(
        JOBS[job](new_session, odd_source), REFERENCE_SQL_BY_JOB[job], odd_source
    )
