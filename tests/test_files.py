"""Tests for ingesting raw sales and holiday files. The malformed files are synthetic."""

import gzip
import json
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.example import HEADER, LINES, write_lines
from tests.support import NO_COALESCE_CONF, get_query_plan, settings, to_sorted_tuples
from tillroll.analysis.profile import describe_numeric
from tillroll.quality.files import find_validation_errors
from tillroll.schema import RAW_SALES
from tillroll.sources.csv_lines import read_lines
from tillroll.sources.inferred_csv import read_inferred
from tillroll.sources.sales_files import Delivery, parse_sales
from tillroll.sources.scratch import materialise
from tillroll.sources.tables import Table

SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "3000",
    "spark.sql.files.openCostInBytes": "0",
}
HOLIDAY_RESPONSE = json.dumps(
    {"holidays": [{"name": "Winter Day", "date": "2024-01-04"}]}
)


def generate_sales_lines(start: int, stop: int) -> list[str]:
    return [
        LINES[0].replace("I-01", str(invoice_id)) for invoice_id in range(start, stop)
    ]


def test_rejected_files_report_all_reasons(spark, tmp_path):
    files = {
        "bare": [HEADER],
        "cells": [
            HEADER,
            LINES[0].replace("1/4/2019", "2/30/2019"),
            LINES[0].replace(",2,", ",two,"),
            '"open',
        ],
        "columns": [HEADER.replace("Payment,cogs", "payment"), LINES[0]],
        "twice": [HEADER, LINES[0], HEADER],
        "all": [
            HEADER.replace("Rating", "Ratnig"),
            '"open',
            LINES[0].replace("1/4/2019", "2019-01-04"),
        ],
        "uncounted": [HEADER.replace("Quantity", "Count"), LINES[0]],
    }
    for name, lines in files.items():
        write_lines(tmp_path / name, lines)
    validation_results = Delivery.from_folder(spark, str(tmp_path)).verdicts().collect()
    assert {Path(row.file_id).name: row.reasons for row in validation_results} == {
        "bare": [],
        "cells": ["malformed: *", "not_date: Date", "not_integer: Quantity"],
        "columns": ["malformed: *", "missing_column: Payment", "missing_column: cogs"],
        "twice": ["repeated_header: *"],
        "all": ["malformed: *", "missing_column: Rating", "not_date: Date"],
        "uncounted": ["missing_column: Quantity"],
    }


@pytest.mark.parametrize("folder", ["spare.parts/in", "in.parts", "in [1]"])
def test_part_files_require_a_parts_directory_inside_the_delivery(
    spark, tmp_path, folder
):
    for name in ("a.csv", "b.csv", "old.parts/monday/c.csv", "old.parts/monday/d.csv"):
        write_lines(tmp_path / folder / name, [HEADER, *LINES])
    validation_results = (
        Delivery.from_folder(spark, str(tmp_path / folder)).verdicts().collect()
    )
    assert {Path(row.file_id).name: row.n_rows for row in validation_results} == {
        f"{name}.csv": 8 for name in "abcd"
    }


@pytest.mark.parametrize(
    ("n_files", "broadcast_limit"), [(1_000_000, "1g"), (1000, "-1")]
)
def test_header_shuffle_join_spreads_large_file_across_partitions(
    spark, n_files, broadcast_limit
):
    headers_df = spark.range(n_files).select(
        col("id").alias("file_id"),
        lit(HEADER).alias("header_text"),
        lit(HEADER.split(",")).alias("names"),
    )
    lines_df = spark.range(600_000).selectExpr(
        f"if(id % 3 = 0, 0, id % {n_files}) AS file_id", "id", "'x' AS line_text"
    )
    with settings(
        spark,
        {**NO_COALESCE_CONF, "spark.sql.autoBroadcastJoinThreshold": broadcast_limit},
    ):
        parsed_df = parse_sales(lines_df, materialise(headers_df, "headers"), "id")
        broadcasts = re.findall(
            r"\) BroadcastExchange\nInput \[\d+\]: (.*)", get_query_plan(parsed_df)
        )
        n_partitions = (
            parsed_df.select("file_id", spark_partition_id().alias("task"))
            .filter("file_id = 0")
            .distinct()
            .count()
        )
    assert not any("file_id" in columns for columns in broadcasts)
    assert n_partitions > 1


def test_validation_errors_report_source_line_numbers(spark, tmp_path):
    invalid_line = LINES[0].replace("21.0", "21 EUR")
    write_lines(
        tmp_path / "a.csv",
        [
            HEADER,
            "",
            *generate_sales_lines(0, 150),
            invalid_line,
            *generate_sales_lines(0, 50),
        ],
        "\r\n",
    )
    with settings(spark, SMALL_PARTITIONS_CONF):
        errors_df = find_validation_errors(read_lines(spark, str(tmp_path)))
    assert to_sorted_tuples(errors_df.drop("file_id")) == [
        (153, "Total", "not_number", "21 EUR", invalid_line)
    ]


def test_schema_inference_picks_narrowest_types(spark, tmp_path):
    lines = ["n,x.y,Time,none", '"1",2,13:08,NA', "", "-2,2.5", "1,2,3,4,5"]
    df = read_inferred(spark, write_lines(tmp_path / "a.csv", lines))
    assert df.dtypes == [
        ("n", "bigint"),
        ("x.y", "double"),
        ("Time", "string"),
        ("none", "string"),
    ]
    assert to_sorted_tuples(df) == [(-2, 2.5, None, None), (1, 2.0, "13:08", None)]
    assert to_sorted_tuples(describe_numeric(df).select("column_name", "p50")) == [
        ("n", -0.5),
        ("x.y", 2.25),
    ]
