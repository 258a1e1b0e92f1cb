"""Check that every deterministic job returns the same rows as its SQL definition."""

import pytest

from tallyhouse.cli import discover_jobs
from tallyhouse.schemas import INPUT_TABLES
from tallyhouse.sql_definitions import get_sql_definition
from tests import odd_data
from tests.compare import assert_same_rows, run_duckdb_query
from tests.rows import write_input_files

parametrize_sql_jobs = pytest.mark.parametrize(
    "job",
    [
        pytest.param(job, id=name)
        for name, job in discover_jobs().items()
        if get_sql_definition(job)
    ],
)


def assert_matches_sql_definition(spark, job, folder):
    assert_same_rows(
        job(spark, folder), run_duckdb_query(get_sql_definition(job), folder)
    )


@parametrize_sql_jobs
def test_on_edge_case_data(spark, odd_folder, small_batches, job):
    assert_matches_sql_definition(spark, job, odd_folder)


@pytest.mark.slow
@parametrize_sql_jobs
def test_on_sample_data(spark, data_dir, job):
    assert_matches_sql_definition(spark, job, f"{data_dir}/sf0.01")


@pytest.mark.slow
@parametrize_sql_jobs
def test_without_broadcasts_ansi_mode_or_utc(
    spark, source, configure, small_batches, no_broadcast, job
):
    configure(
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    assert_matches_sql_definition(spark, job, odd_data.write(source, seed=1))


@pytest.mark.slow
@parametrize_sql_jobs
def test_on_empty_tables(spark, source, job):
    write_input_files(source, **dict.fromkeys(INPUT_TABLES, ()))
    assert_matches_sql_definition(spark, job, source)
