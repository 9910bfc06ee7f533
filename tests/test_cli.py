from __future__ import annotations

import pytest

from headsign.cli import main
from headsign.model.tables import BRONZE_LINES
from headsign.sources.warehouse import Warehouse
from tests.builders import make_df, line


def test_rejected_load_returns_nonzero_exit_code(spark, tmp_path):
    conflicting_df = make_df(
        spark, BRONZE_LINES, [line("A", "Parc"), line("A", "Port")]
    )
    Warehouse.under(spark, str(tmp_path))[BRONZE_LINES].append(conflicting_df)
    options = [
        "--warehouse",
        str(tmp_path),
        "--landing",
        "not read",
        "--job",
        "silver_lines",
    ]
    assert main(["cycle", *options]) == 1


def test_query_writes_parquet_output(spark, folders, tmp_path):
    output = str(tmp_path / "result")
    assert (
        main(
            ["query", "check_not_null", "--data", folders["sample"], "--output", output]
        )
        == 0
    )
    assert spark.read.parquet(output).count() == 24


def test_query_reads_from_warehouse(spark, tmp_path, capsys):
    versions_df = make_df(
        spark, BRONZE_LINES, [line("A", "Parc"), line("A", "Port", 5)]
    )
    Warehouse.under(spark, str(tmp_path))[BRONZE_LINES].append(versions_df)
    assert main(["query", "line_change_log", "--data", str(tmp_path)]) == 0
    assert "|line_name|Parc|Port|" in capsys.readouterr().out.replace(" ", "")


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert (
        "departure_board             The next three departures"
        in capsys.readouterr().out
    )
