from decimal import Decimal
from pathlib import Path

import pytest

from aforo import cli
from aforo.catalog import JOBS
from tests.support import write_data_dir, values


def test_option_types_are_inferred_from_defaults():
    parse = cli.build_parser().parse_args
    assert parse(["borough_ranking", "in", "--filters", "0", "2"]).filters == [0, 2]
    assert parse(
        ["missing_location_recovery", "in", "--radius", "0.02"]
    ).radius == Decimal("0.02")
    assert parse(["csv_load_weather", "in", "--null-token", ""]).null_token == ""


def test_prints_result(spark, awkward_data, capsys):
    sql = "SELECT count(*) AS tiers FROM dim_indice_des"
    cli.main(["adhoc_view_queries", awkward_data, "--sql", sql])
    assert "|tiers|" in capsys.readouterr().out


def test_saves_result(spark, awkward_data, tmp_path):
    path = str(tmp_path / "kpis")
    cli.main(
        [
            "kpi_report",
            awkward_data,
            "--filters",
            "9",
            "--save",
            path,
            "--format",
            "csv",
        ]
    )
    assert values(spark.read.csv(path, header=True)) == [("9", "0", "0", "0", "N/D")]


def test_rejected_load_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="would leave a fact empty"):
        cli.main(["warehouse_bootstrap", write_data_dir(tmp_path)])


def test_docs_list_every_job():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in guide] == []
