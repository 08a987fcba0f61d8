"""Tests of queries on small synthetic datasets against hand-computed results."""

from datetime import date, datetime, timezone
from decimal import Decimal as D
from hashlib import md5

import pytest

from tests.example import HEADER, INCREMENTAL_LINES, LINES
from tests.support import (
    assert_same_rows,
    local_path,
    create_df_from_spec,
    to_sorted_tuples,
    write_dataset,
)
from tillroll.quality import queries as quality
from tillroll.quality.names import find_spelling_variants
from tillroll.quality.raw import find_amount_mismatches
from tillroll.schema import RAW_SALES
from tillroll.sources.datasets import (
    HOLIDAY_CACHE,
    SALES_CSV_LINES,
    STORED_BRANCHES,
    STORED_FACTS,
    STORED_INVOICES,
)
from tillroll.sources.tables import Table
from tillroll.warehouse import maintenance
from tillroll.warehouse.daily import DailySalesTable

FRIDAY = date(2024, 1, 5)
SATURDAY = date(2024, 1, 6)
MONDAY = date(2024, 1, 8)
LAST_YEAR = date(2023, 6, 1)
FIRST, SECOND, THIRD = (
    datetime(2024, 1, day, 23, tzinfo=timezone.utc) for day in (6, 9, 10)
)


def key(natural_key: str) -> str:
    return md5(natural_key.encode()).hexdigest()


def number(natural_key: str) -> int:
    return int(key(natural_key)[:15], 16)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_csv_line_records(*file_contents: list[str]) -> list[dict]:
    numbered_lines = (
        (file_id, *line)
        for file_id, lines in enumerate(file_contents, 1)
        for line in enumerate(lines)
    )
    return make_records("file_id line_no line_text", *numbered_lines)


RAW_ROWS = make_records(
    "src_seq invoice_id branch city customer_type gender product_line unit_price quantity tax_5percent total "
    "sale_date sale_time payment rating loaded_at",
    (
        1,
        "a",
        "N",
        "Oak",
        "M",
        "F",
        "Tea",
        10.0,
        2,
        1.0,
        21.009,
        "2024-01-05",
        "9:05",
        "Cash",
        8.0,
        FIRST,
    ),
    (
        2,
        "a",
        "N",
        "Oak",
        "M",
        "F",
        "Pie",
        40.0,
        1,
        2.0,
        42.0,
        "2024-01-06",
        "09:30",
        "Card",
        6.0,
        FIRST,
    ),
    (
        3,
        "b",
        "N",
        "Elm",
        "MF",
        "",
        "Tea",
        20.0,
        -1,
        -1.0,
        -21.0,
        "2024-01-08",
        "24:00",
        "Cash",
        None,
        SECOND,
    ),
    (
        4,
        None,
        "S",
        "Ash",
        "V",
        None,
        None,
        None,
        3,
        None,
        9.0,
        "2024-13-01",
        "9:00",
        None,
        5.0,
        SECOND,
    ),
    (
        5,
        "a",
        "N",
        "Oak",
        "M",
        "F",
        "Tea",
        10.0,
        2,
        1.0,
        21.009,
        "2024-01-05",
        "9:05",
        "Cash",
        8.0,
        THIRD,
    ),
)
FACTS = make_records(
    "sale_id branch_id customer_id product_id payment_id date_id invoice_id quantity total_amount loaded_at",
    (
        7,
        key("N"),
        key("MF"),
        key("Pie"),
        key("Card"),
        SATURDAY,
        "x",
        1,
        D("5.00"),
        SECOND,
    ),
    (
        7,
        key("N"),
        key("MF"),
        key("Pie"),
        key("Card"),
        SATURDAY,
        "x",
        1,
        D("5.00"),
        FIRST,
    ),
    (7, "", None, key("Jam"), None, LAST_YEAR, None, 2, None, THIRD),
)
BRANCHES = make_records(
    "write_seq branch_id city_name region _version",
    (1, key("N"), "Oak", "East", 2),
    (2, key("N"), "Fir", "West", 1),
    (3, key("S"), None, "", 1),
    (4, key("Shut"), "Yew", "", 1),
)
INVOICES = make_records(
    "write_seq invoice_id invoice_date branch_id customer_id payment_method_id",
    (1, "a", FRIDAY, "404", 404, "404"),
    (2, "a", FRIDAY, str(number("N")), number("MF"), None),
    (3, "a", None, "404", number("V"), str(number("Cash"))),
)
CSV_LINES = [
    HEADER,
    "a,N,,,,,,1,,3.0,1/5/2024",
    "c,N,,,,,,1,,,1/5/2024",
    "a,E,,,,,,4,,1.5,1/1/2000",
]


@pytest.fixture(scope="module")
def hand_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("by-hand")
    holidays = make_records(
        "entry_id holiday_name holiday_date", (1, "Twelfth Day", "2020-01-06")
    )
    tables = [
        (RAW_SALES, RAW_ROWS),
        (STORED_FACTS, FACTS),
        (STORED_BRANCHES, BRANCHES),
        (STORED_INVOICES, INVOICES),
    ]
    for spec, rows in [
        *tables,
        (HOLIDAY_CACHE, holidays),
        (SALES_CSV_LINES, make_csv_line_records(CSV_LINES)),
    ]:
        write_dataset(data_dir, spec, rows)
    return str(data_dir)


def test_appends_facts_after_max_id_without_rewriting_existing_files(spark):
    table = Table.working_copy(
        STORED_FACTS, create_df_from_spec(spark, STORED_FACTS, FACTS)
    )
    original_mtimes = {
        path: local_path(path).stat().st_mtime_ns for path in table.read().inputFiles()
    }
    assert (
        maintenance.append_new_facts(
            table, create_df_from_spec(spark, RAW_SALES, RAW_ROWS)
        )
        == 7
    )
    assert (
        original_mtimes.items()
        < {
            path: local_path(path).stat().st_mtime_ns
            for path in table.read().inputFiles()
        }.items()
    )
    appended_df = table.read().filter("sale_id > 7 AND loaded_at > '2025-01-01'")
    assert sorted(
        appended_df.select(
            "sale_id", "branch_id", "customer_id", "date_id", "total_amount"
        ).collect()
    ) == [
        (8, key("N"), key("MF"), FRIDAY, D("21.00")),
        (9, key("N"), key("MF"), FRIDAY, D("21.00")),
        (10, key("N"), key("MF"), SATURDAY, D("42.00")),
        (11, key("N"), key("MF"), MONDAY, D("-21.00")),
        (12, key("S"), None, None, D("9.00")),
    ]


def test_deduplicates_stored_fact_table(spark):
    table = Table.working_copy(
        STORED_FACTS, create_df_from_spec(spark, STORED_FACTS, FACTS)
    )
    assert to_sorted_tuples(
        maintenance.deduplicate_table(table).select("quantity", "n_copies")
    ) == [(1, 2), (2, 1)]
    assert_same_rows(table.read(), create_df_from_spec(spark, STORED_FACTS, FACTS[1:]))


def test_daily_update_prunes_raw_partitions_between_affected_dates(spark, tmp_path):
    unaffected_row = {**RAW_ROWS[0], "src_seq": 6, "sale_date": str(LAST_YEAR)}
    raw_table = Table.working_copy(
        RAW_SALES, create_df_from_spec(spark, RAW_SALES, [*RAW_ROWS, unaffected_row])
    )
    daily_table = DailySalesTable(spark, str(tmp_path))
    daily_table.fill(raw_table.read())
    # Corrupt the unaffected partition's file so the test fails if it is read.
    (unaffected_file,) = (
        path for path in raw_table.read().inputFiles() if "period=20230600" in path
    )
    local_path(unaffected_file).write_bytes(b"no Parquet")
    updated_df = daily_table.update(
        raw_table,
        create_df_from_spec(
            spark, RAW_SALES, [RAW_ROWS[0], {**RAW_ROWS[0], "sale_date": "2000-01-01"}]
        ),
    )
    assert to_sorted_tuples(
        updated_df.filter("touched").select("sale_date", "n_lines")
    ) == [(date(2000, 1, 1), 1), (FRIDAY, 3)]


def test_validates_total_against_price_and_quantity_regardless_of_reported_tax(spark):
    amounts = [
        (1, None, 999.0),
        (2, 7.0, 21.0),
        (3, 7.0, 27.0),
        (4, 1.0, 21.0),
        (5, 4.0, 24.0),
    ]
    rows = [
        {**row, "unit_price": 10.0, "quantity": 2}
        for row in make_records("src_seq tax_5percent total", *amounts)
    ]
    raw_df = create_df_from_spec(spark, RAW_SALES, rows)
    total_mismatches = [(1, "total", 999.0, 21.0), (3, "total", 27.0, 21.0)]
    tax_mismatches = [(2, "tax_5percent", 7.0, 1.0), (3, "tax_5percent", 7.0, 1.0)]
    assert_same_rows(
        find_amount_mismatches(raw_df.filter("src_seq < 5")),
        total_mismatches + tax_mismatches,
    )
    assert find_amount_mismatches(raw_df.filter("src_seq = 5"), tax_rate=0.2).isEmpty()


def test_file_is_duplicate_if_all_its_rows_are_ingested_from_earlier_files(
    spark, tmp_path
):
    invalid_file = [HEADER, INCREMENTAL_LINES[0], "broken"]
    reordered_file = [
        ",".join(f'"{cell}"' for cell in reversed(line.split(",")))
        for line in [HEADER, *LINES[::-1]]
    ]
    line_records = make_csv_line_records(
        [HEADER, *LINES],
        ["\N{BYTE ORDER MARK}" + HEADER, *LINES],
        [HEADER, *LINES[2:6]],
        invalid_file,
        invalid_file,
        [HEADER, LINES[0], INCREMENTAL_LINES[0]],
        reordered_file,
        [HEADER, LINES[1], INCREMENTAL_LINES[0]],
        [HEADER],
    )
    write_dataset(tmp_path, SALES_CSV_LINES, line_records)
    expected = [(2, 1, 1, 8), (3, 1, 1, 4), (7, 1, 1, 8), (8, 1, 2, 2)]
    assert (
        to_sorted_tuples(quality.duplicate_sales_files(spark, str(tmp_path)))
        == expected
    )


def test_groups_spelling_variants_ignoring_case_whitespace_and_unicode_form(spark):
    composed = "Café Bar"
    decomposed = "CAFE\u0301\u00a0\tbar "
    fullwidth = "\uff23afé Bar"
    branches = [
        composed,
        decomposed,
        decomposed,
        fullwidth,
        "Cafe Bar",
        "",
        "\u2003",
        None,
    ]
    raw_df = create_df_from_spec(
        spark, RAW_SALES, [{"branch": name, "city": composed} for name in branches]
    )
    assert_same_rows(
        find_spelling_variants(raw_df),
        [
            ("branch", composed, "café bar", decomposed, 1, 3),
            ("branch", decomposed, "café bar", decomposed, 2, 3),
            ("branch", fullwidth, "café bar", decomposed, 1, 3),
            ("branch", "", "", "", 1, 2),
            ("branch", "\u2003", "", "", 1, 2),
        ],
    )
