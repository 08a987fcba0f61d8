"""Tests that streaming output matches the batch jobs after a failure between a write and its checkpoint commit."""

import random
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.support import assert_same_rows, fail_after, write_dataset
from tillroll import schema
from tillroll.analysis import queries as analysis
from tillroll.analysis.measures import aggregate_daily
from tillroll.operators.holidays import with_holidays
from tillroll.sources.datasets import read_holidays, read_raw_sales
from tillroll.sources.dated_tables import DatePartitionedTable
from tillroll.sources.scratch import CHECKPOINT_DIR_CONF
from tillroll.sources.tables import Table
from tillroll.streaming import loads, reports, runner
from tillroll.streaming.runner import stream_raw_sales
from tillroll.warehouse import queries as batch


@pytest.fixture
def rows(spark, tmp_path):
    """Stream the edge-case raw sales in random order as three micro-batches."""
    sales = next(
        records
        for spec, records in awkward.generate_datasets()
        if spec is schema.RAW_SALES
    )
    random.Random(5).shuffle(sales)
    for batch_index in range(3):
        write_dataset(
            tmp_path / "inbox",
            schema.RAW_SALES,
            sales[batch_index::3],
            f"batch-{batch_index}",
        )
    return stream_raw_sales(spark, str(tmp_path / "inbox"), max_files_per_batch=1)


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


def run_with_restart(start_query, table_class: type, write_method: str) -> None:
    """Fail a streaming query after it writes its second micro-batch, then run it to completion from its checkpoint."""
    should_fail = iter([False, True])
    with fail_after(
        table_class, write_method, lambda _: next(should_fail)
    ), pytest.raises(StreamingQueryException, match="Stopped"):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_stream_cleans_up_scratch_tables_and_expired_versions(
    spark, rows, tmp_path, checkpoint, monkeypatch
):
    monkeypatch.setattr(runner, "READER_GRACE", timedelta(0))
    scratch_dir = Path(spark.conf.get(CHECKPOINT_DIR_CONF))
    table = loads.invoice_table(spark, str(tmp_path / "table"))
    initial_paths = set(scratch_dir.iterdir())
    loads.start_invoice_upsert(rows, table, checkpoint).awaitTermination()
    assert set(scratch_dir.iterdir()) == initial_paths
    assert (
        len(list((tmp_path / "table").rglob("*.parquet")))
        == len(table.read().inputFiles())
        > 0
    )


def test_invoice_upsert_matches_batch_table(
    spark, rows, awkward_dir, tmp_path, checkpoint
):
    table = loads.invoice_table(spark, str(tmp_path / "invoices"))
    run_with_restart(
        partial(loads.start_invoice_upsert, rows, table, checkpoint),
        DatePartitionedTable,
        "merge",
    )
    assert_same_rows(
        table.read().drop("src_seq"), batch.nds_invoices(spark, awkward_dir)
    )


def test_monthly_report_counts_each_invoice_once(spark, rows, awkward_dir, checkpoint):
    table = Table.working_copy(
        reports.MONTHLY_REPORT, reports.MONTHLY_REPORT.empty(spark)
    )
    run_with_restart(
        partial(reports.start_monthly_report, rows, table, checkpoint), Table, "replace"
    )
    assert_same_rows(
        table.read().drop("batch_id"), analysis.monthly_sales(spark, awkward_dir)
    )
    assert all(
        "RocksDBStateStoreProvider" in path.read_text()
        for path in Path(checkpoint, "offsets").glob("[0-9]")
    )
    assert list(Path(checkpoint, "state").rglob("3.zip"))


def test_daily_report_includes_late_arriving_rows(
    spark, rows, awkward_dir, tmp_path, checkpoint
):
    table = reports.daily_report_table(spark, str(tmp_path / "days"))
    holidays_df = read_holidays(spark, awkward_dir)
    run_with_restart(
        partial(reports.start_daily_report, rows, holidays_df, table, checkpoint),
        DatePartitionedTable,
        "merge",
    )
    daily_df = aggregate_daily(
        read_raw_sales(spark, awkward_dir), "n_lines", "total_sales", "quantity"
    )
    expected_df = reports.DAILY_REPORT.without("batch_id").conform(
        with_holidays(daily_df, holidays_df)
    )
    assert_same_rows(table.read().drop("batch_id"), expected_df)
