"""Tests that stored tables survive failed writes and catalog loss without losing data."""

import time
from datetime import date, timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit, raise_error, upper

from tests.support import (
    NO_COALESCE_CONF,
    assert_same_rows,
    create_df,
    local_path,
    get_query_plan,
    settings,
    to_sorted_tuples,
)
from tillroll.schema import BIGINT, DATE, TEXT, TableSpec
from tillroll.session import LISTING_PARALLELISM_CONF
from tillroll.sources import periods, versions
from tillroll.sources.dated_tables import DatePartitionedTable
from tillroll.sources.scratch import CHECKPOINT_DIR_CONF, materialise
from tillroll.sources.tables import Table
from tillroll.warehouse.maintenance import sort_by_date, with_storage_position

NOTES = TableSpec("notes", dict(note_id=BIGINT, text=TEXT))
DIARY = TableSpec("diary", dict(day=DATE, text=TEXT))
JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 5)


def get_partition_periods(paths) -> set[int]:
    return {int(path.partition("period=")[2].partition("/")[0]) for path in paths}


def with_injected_failure(df):
    return df.withColumn(
        "text", raise_error(concat(lit("made-up failure "), "text")).cast("string")
    )


@pytest.fixture
def notes(spark) -> Table:
    return Table.working_copy(NOTES, create_df(spark, NOTES.ddl, [(1, "a"), (2, "b")]))


@pytest.fixture
def diary(spark, tmp_path) -> DatePartitionedTable:
    table = DatePartitionedTable(spark, str(tmp_path), DIARY.by_date("day"))
    table.replace(
        create_df(spark, DIARY.ddl, [(JANUARY, "a"), (FEBRUARY, "b"), (None, "c")])
    )
    return table


def test_replace_can_read_from_target_table(notes):
    original_df = notes.read()
    notes.replace(original_df.withColumn("text", upper("text")))
    assert to_sorted_tuples(notes.read()) == [(1, "A"), (2, "B")]
    assert (
        to_sorted_tuples(original_df)
        == to_sorted_tuples(notes.spark.read.parquet(*notes.superseded()))
        == [(1, "a"), (2, "b")]
    )


def test_failed_replace_leaves_table_unchanged(notes):
    with pytest.raises(PySparkException, match="made-up failure"):
        notes.replace(with_injected_failure(notes.read()))
    assert to_sorted_tuples(notes.read()) == [(1, "a"), (2, "b")]
    assert notes.superseded() == {}


def test_create_recovers_latest_committed_version_after_catalog_loss(spark, notes):
    notes.replace(notes.read().filter("note_id = 1"))
    notes.append(create_df(spark, "text string, note_id int", [("c", 3)]))
    with pytest.raises(PySparkException):
        notes.replace(with_injected_failure(notes.read()))
    spark.sql(f"DROP TABLE {notes.name}")
    assert to_sorted_tuples(notes.create().read()) == [(1, "a"), (3, "c")]


def test_highest_key_is_correct_regardless_of_hint(notes):
    assert [notes.highest_key(hint) for hint in (None, 1, 2, 50)] == [2] * 4


def test_merge_rewrites_only_affected_existing_partitions(spark, diary):
    diary.merge(create_df(spark, DIARY.ddl, [(date(2000, 1, 1), "d")]), ["day"])
    assert diary.superseded() == {}
    diary.merge(create_df(spark, DIARY.ddl, [(FEBRUARY, "B"), (None, "C")]), ["day"])
    assert_same_rows(
        diary.read(),
        [(date(2000, 1, 1), "d"), (JANUARY, "a"), (FEBRUARY, "B"), (None, "C")],
    )
    assert get_partition_periods(diary.superseded()) == {0, 20240200}


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_oversized_month_is_split_into_daily_partitions_and_merged_by_day(
    spark, diary, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(periods, "MAX_MONTH_ROWS", 2)
    jan_6, jan_7 = date(2024, 1, 6), date(2024, 1, 7)
    diary.merge(create_df(spark, DIARY.ddl, [(jan_6, "d"), (jan_7, "e")]), ["day"])
    files = diary.read().inputFiles()
    assert get_partition_periods(files) == {0, 20240105, 20240106, 20240107, 20240200}

    # Corrupt the other partitions' files so that the merge fails if it reads any of them.
    original_contents = {
        local_path(path): local_path(path).read_bytes()
        for path in files
        if "20240106" not in path
    }
    for path in original_contents:
        path.write_bytes(b"no Parquet")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        diary.merge(
            create_df(spark, DIARY.ddl, [(jan_6, "D"), (date(2000, 1, 1), "f")]),
            ["day"],
        )
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert sorted(row.text for row in diary.read().collect()) == [
        "D",
        "a",
        "b",
        "c",
        "e",
        "f",
    ]
    assert get_partition_periods(diary.superseded()) == {20240100, 20240106}


def test_failed_merge_can_be_retried_idempotently(spark, diary):
    batch_df = create_df(spark, DIARY.ddl, [(date(2024, 1, 6), "d")])
    with pytest.raises(PySparkException, match="made-up failure"):
        diary.merge(
            batch_df,
            ["day"],
            lambda target_df, source_df: with_injected_failure(
                target_df.union(source_df)
            ),
        )
    assert diary.read().count() == 3
    for _ in range(2):
        diary.merge(batch_df, ["day"])
    assert sorted(row.text for row in diary.read().collect()) == ["a", "b", "c", "d"]


def test_replace_drops_partitions_missing_from_new_data(spark, diary):
    diary.merge(create_df(spark, DIARY.ddl, [(FEBRUARY, "B")]), ["day"])
    diary.replace(create_df(spark, DIARY.ddl, [(JANUARY, "A")]))
    assert len(versions.expire_versions(spark, diary.superseded(), timedelta(0))) == 2
    assert (
        to_sorted_tuples(diary.read()) == [(JANUARY, "A")] and diary.superseded() == {}
    )


def test_sort_by_date_partitions_by_month_and_orders_each_date_by_key(spark):
    table = Table.working_copy(
        DIARY,
        create_df(
            spark, DIARY.ddl, [(JANUARY, text) for text in "fbd"] + [(None, "x")]
        ),
    )
    table.append(
        create_df(
            spark,
            DIARY.ddl,
            [(FEBRUARY, "y"), (JANUARY, None), *((JANUARY, text) for text in "eaac")],
        )
    )
    with settings(spark, NO_COALESCE_CONF):
        table = sort_by_date(table, "day", "text")
    january_df = table.read_periods(
        periods.affected_periods(
            create_df(spark, DIARY.ddl, [(JANUARY, None)]), table.spec
        )
    )
    assert (
        get_partition_periods(january_df.inputFiles()) == {20240100}
        and len(january_df.inputFiles()) > 1
    )
    expected = [
        (JANUARY, text, position) for position, text in enumerate([*"aabcdef", None], 1)
    ]
    assert_same_rows(
        with_storage_position(table).drop("stored_date"),
        [*expected, (FEBRUARY, "y", 1), (None, "x", 1)],
    )


def test_expire_versions_deletes_only_current_run_versions_past_retention(spark, notes):
    for _ in range(2):
        notes.replace(notes.read())
    in_progress_dir = local_path(notes.folder) / "v00000003" / "_temporary"
    in_progress_dir.mkdir(parents=True)
    assert versions.expire_versions(spark, notes.superseded(), timedelta(hours=1)) == {}
    with patch.object(versions, "_written_here", set()):
        assert set(
            versions.expire_versions(spark, notes.superseded(), timedelta(0)).values()
        ) == {False}
    assert len(notes.superseded()) == 2

    with patch.object(time, "time", return_value=time.time() + 7200):
        expired = versions.expire_versions(
            spark, notes.superseded(), timedelta(hours=1)
        )
    assert (
        len(expired) == 2
        and all(expired.values())
        and not any(local_path(path).exists() for path in expired)
    )
    assert (
        to_sorted_tuples(notes.read()) == [(1, "a"), (2, "b")]
        and in_progress_dir.exists()
    )


def test_materialise_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_DIR_CONF) in path
        for path in materialise(spark.range(3), "t").inputFiles()
    )


@pytest.fixture
def odd_notes(spark):
    return create_df(
        spark, NOTES.ddl, [(-5, " a "), (2, None), (3, ""), (10**15, "\U0001f600")]
    )


@pytest.mark.parametrize(("n_months", "is_split"), [(20, False), (2, True)])
def test_range_partitioning_is_used_only_when_a_period_is_large(
    spark, n_months, is_split
):
    records = [(date(2000 + i % n_months, 1, 5), str(i)) for i in range(40)]
    df = periods.laid_out(
        create_df(spark, DIARY.ddl, records), DIARY.by_date("day", "text")
    )
    assert ("rangepartitioning" in get_query_plan(df)) == is_split
    assert to_sorted_tuples(df) == to_sorted_tuples(
        (day, text, day.year * 10_000 + 100) for day, text in records
    )


def test_listing_parallelism_is_lowered_unless_explicitly_configured(spark, tmp_path):
    with settings(spark, {LISTING_PARALLELISM_CONF: "77"}):
        DatePartitionedTable(spark, str(tmp_path), DIARY)
        assert spark.conf.get(LISTING_PARALLELISM_CONF) == "77"
        spark.conf.unset(LISTING_PARALLELISM_CONF)
        DatePartitionedTable(spark, str(tmp_path), DIARY)
        assert spark.conf.get(LISTING_PARALLELISM_CONF) == "8"
