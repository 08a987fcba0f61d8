"""End-to-end CLI tests, from input files to exit codes."""

import json
import re

import pytest

from tests import example
from tillroll import cli


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Return a CLI runner that uses the test session and preserves the scratch space other tests still need."""
    monkeypatch.setattr(cli, "clear_scratch", lambda _: None)

    def run_command(*args) -> tuple[int, str]:
        return cli.main(list(map(str, args))), capsys.readouterr().out

    return run_command


def test_load_and_audit(spark, run, tmp_path):
    warehouse_args = [
        "--namespaces",
        "shop_normalised",
        "shop_star",
        "--location",
        tmp_path / "ware house",
    ]
    assert run(
        "load",
        "--sales",
        example.write_sales_csv(tmp_path / "monday", example.LINES),
        *warehouse_args,
    ) == (0, "")
    assert run("audit", *warehouse_args) == (0, "")

    spark.sql(
        "INSERT INTO shop_star.fact_sales SELECT * FROM shop_star.fact_sales WHERE invoice_id = 'I-04'"
    )
    exit_code, output = run("audit", *warehouse_args)
    assert (
        exit_code == cli.EXIT_CODE_FINDINGS
        and "fact_sales" in output
        and "Home" in output
    )


def test_watch_ingests_only_new_files(spark, run, tmp_path):
    warehouse_args = [
        "--namespaces",
        "watched_normalised",
        "watched_star",
        "--location",
        tmp_path / "warehouse",
    ]
    for day, lines in (
        ("monday", example.LINES),
        ("tuesday", example.INCREMENTAL_LINES),
    ):
        example.write_sales_csv(tmp_path / "inbox" / day, lines)
        exit_code, output = run(
            "watch",
            "--inbox",
            tmp_path / "inbox",
            "--checkpoint",
            tmp_path / "seen",
            *warehouse_args,
        )
        assert exit_code == 0 and "landed" in output
    spark.catalog.refreshTable("watched_normalised.raw_sales")
    assert spark.table("watched_normalised.raw_sales").count() == 10


def test_check_reports_validation_errors(spark, run, tmp_path):
    # The misspelt header and invalid quantity are intentional.
    example.write_lines(
        tmp_path / "in" / "header.csv", [example.HEADER.replace("Rating", "Ratnig")]
    )
    example.write_sales_csv(tmp_path / "in", [example.LINES[0].replace(",2,", ",two,")])
    exit_code, output = run(
        "check", "--sales", tmp_path / "in", "--output", tmp_path / "out"
    )
    assert (
        exit_code == cli.EXIT_CODE_FINDINGS
        and "Ratnig" in output
        and "not_integer" in output
    )
    assert spark.read.parquet(str(tmp_path / "out" / "lines")).first().cell == "two"


def test_check_writes_findings_beyond_display_limit(spark, run, tmp_path):
    for i in range(60):
        example.write_lines(
            tmp_path / "in" / f"{i}.csv",
            [example.HEADER.replace("Rating", f"Rating {i}")],
        )
    example.write_lines(tmp_path / "in" / "empty.csv", [])
    assert (
        run("check", "--sales", tmp_path / "in", "--output", tmp_path / "out")[0]
        == cli.EXIT_CODE_FINDINGS
    )
    header_findings = spark.read.parquet(str(tmp_path / "out" / "headers")).collect()
    assert {row.extra_columns for row in header_findings} == {
        f"Rating {i}" for i in range(60)
    }
    assert spark.read.parquet(str(tmp_path / "out" / "files")).count() == 61


def test_holidays_writes_cache_file(run, tmp_path):
    body = json.dumps({"holidays": [{"name": "Eve", "date": "2024-03-02"}]})
    response_path = example.write_lines(tmp_path / "a.json", [body])
    exit_code, output = run(
        "holidays", "--file", tmp_path / "holidays.csv", "--responses", response_path
    )
    assert exit_code == 0 and "Eve" in output and (tmp_path / "holidays.csv").is_file()


def test_query_writes_result(spark, run, sample_dir, tmp_path):
    assert run(
        "query", "monthly_sales", "--data", sample_dir, "--output", tmp_path / "months"
    ) == (0, "")
    assert spark.read.parquet(str(tmp_path / "months")).count() == 12
