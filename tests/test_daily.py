"""End-to-end tests for the daily job (modes, retries and restart) and the CLI."""

import pytest

from aerolake import cli
from aerolake.plans.features.matrix import build_flight_features
from tests.builders import flight, write_table

PANEL_COLUMNS = "panel string, label string, measure string, amount double"


class StageRecorder:
    """Test double that records which stages ran and raises configured failures."""

    def __init__(self):
        self.ran, self.failures = [], {}

    def stage(self, name):
        def run(_stages):
            self.ran.append(name)
            if self.failures.get(name):
                raise self.failures[name].pop()
            return len(name)

        return run


def test_cli_lists_and_runs_jobs(spark, odd_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    job_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert "kpi_busiest_airports" in job_names and "read_clean_flights" not in job_names

    output_path = str(tmp_path / "top")
    options = ["--data", odd_dir, "--option", "count=2", "--output", output_path]
    assert cli.main(["run", "kpi_busiest_airports", *options]) == 0
    assert [row.airport_code for row in spark.read.parquet(output_path).collect()] == [
        "AAA",
        "BBB",
    ]


def test_cli_runs_sql_only_after_star_schema_is_loaded(warehouse, tables, capsys):
    data_dir = tables(flights_raw=[flight("ONLY", carrier_delay_mins=77)])
    options = ["--data", data_dir, "--warehouse", warehouse.root]
    query = """SELECT concat(flight_id, ':', total_carrier_delay)
        FROM fact_flights JOIN vw_delay_summary USING (flight_date)"""
    assert cli.main(["sql", query, *options]) == 1
    assert cli.main(["run", "load_star_schema", *options]) == 0
    assert cli.main(["sql", query, *options]) == 0
    assert "ONLY:77" in capsys.readouterr().out


def test_cli_stream_processes_available_data(spark, warehouse, tmp_path, capsys):
    (tmp_path / "flights_raw.parquet").mkdir()
    write_table(
        tmp_path / "flights_raw.parquet" / "first.parquet", "flights_raw", [flight()]
    )
    options = ["--data", str(tmp_path), "--warehouse", warehouse.root]
    assert cli.main(["stream", "airport_daily", *options]) == 0
    assert "NORMAL" in capsys.readouterr().out
