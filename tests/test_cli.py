from datetime import date

from tallyhouse import cli
from tallyhouse.plans import reports
from tests.rows import values


def test_runs_job_with_options_and_writes_output(spark, odd_folder, target):
    job = reports.recent_purchases_by_city_marital_status
    cli.main(
        [
            job.__name__,
            odd_folder,
            "--report-date",
            "2021-05-31",
            "--months",
            "3",
            "--output",
            target,
        ]
    )
    assert values(spark.read.parquet(target)) == values(
        job(spark, odd_folder, date(2021, 5, 31), 3)
    )


def test_prints_result_by_default(spark, odd_folder, capsys):
    cli.main(["fact_orphan_check", odd_folder])
    assert "orphan_rows" in capsys.readouterr().out


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())


def test_sql_command_queries_star_schema(spark, odd_folder, target):
    statement = "SELECT DISTINCT season FROM sales_fact JOIN time_dim USING (date_id) WHERE half_year = 'H1'"
    cli.main(["sql", odd_folder, statement, "--output", target])
    assert values(spark.read.parquet(target)) == ["Spring", "Winter"]
