"""Small datasets of randomly combined edge-case values. All data, including the malformed text, is synthetic."""

import hashlib
import json
import random
from datetime import date, datetime, timezone
from decimal import Decimal

from tillroll.schema import RAW_SALES, SALES_HEADERS, TableSpec
from tillroll.sources import datasets as specs

SALES_HEADER_NAMES = list(SALES_HEADERS.values())
LOAD_TIMESTAMPS = [
    datetime(2024, 3, day, hour, 30, tzinfo=timezone.utc)
    for day in (1, 2, 9)
    for hour in (0, 23)
]

# "～" sorts before the emoji by code point, but after it in UTF-16.
STRING_VALUES = {
    "invoice_id": [
        None,
        "",
        " ",
        "a",
        "A",
        "a ",
        "～",
        "\U0001f600",
        *(f"T-{i}" for i in range(40)),
    ],
    "branch": [
        None,
        "",
        "North",
        "north",
        "North ",
        "Café",
        "Café",
        'The "Old", Mill',
        "back\\slash",
    ],
    "city": [None, "", "Port", "port", "Hill, Upper", "NA "],
    "customer_type": [None, "Member", "Member ", "Normal", ""],
    "gender": [None, "Female", " Female", "Male"],
    "product_line": [
        None,
        "",
        "Food",
        "food",
        "Tea, coffee",
        "Toys",
        "Tools",
        "Wine",
        "x" * 40_000,
    ],
    "payment": [None, " ", "Cash", "Card"],
    "sale_time": [
        None,
        "",
        "9:05",
        "09:05",
        "9:5",
        "0:0",
        "23:59",
        "24:00",
        "12:60",
        "1:05 PM",
        "13:08:45",
        " 9:05",
    ],
}
VALID_DATES = [
    "2024-02-29",
    "2023-02-28",
    "2023-03-01",
    "2024-01-03",
    "2022-01-03",
    "2023-12-31",
    "2011-12-30",
]
VALID_DATES += [
    "2024-04-06",
    "2024-04-07",
    "2023-05-24",
    "2023-06-10",
    "2023-07-15",
    "1500-03-01",
    "9999-12-31",
]
INVALID_DATES = [
    None,
    "",
    "2023-02-29",
    "2024-1-3",
    "2024-01-03 ",
    "2024-01-03\n",
    "2024-01-03T00:00",
    "0000-01-03",
]
INVALID_DATES += ["2024", "1/3/2024", "٢٠٢٤-01-03"]
CSV_DATES = [
    "",
    "null",
    "1/3/2024",
    "01/03/2025",
    "2/29/2024",
    "12/30/2011",
    "4/7/2025",
    "7/15/2025",
]
AMOUNTS = [
    None,
    0.0,
    -0.0,
    0.125,
    1.015,
    26.145,
    -26.145,
    20.999999999999996,
    0.29,
    0.009999996,
    -0.004,
    1e-12,
]
AMOUNTS += [5.0, 7.25, 19.99, 310.4567, 999.99, 1000.0, 1234567.89]
RATINGS = [None, 0.0, 1.0, 4.15, 7.3, 9.2, 10.0, 99.99, 100.0]


def generate_datasets(seed: int = 7) -> list[tuple[TableSpec, list[dict]]]:
    rng = random.Random(seed)
    return [
        (RAW_SALES, raw_sales(rng)),
        (specs.SALES_CSV_LINES, generate_csv_lines(rng)),
        (specs.STORED_FACTS, generate_stored_facts(rng)),
        (specs.STORED_INVOICES, generate_stored_invoices(rng)),
        (specs.STORED_BRANCHES, generate_stored_branches(rng)),
        (specs.HOLIDAY_CACHE, generate_holiday_cache()),
        (specs.HOLIDAY_RESPONSES, generate_holiday_responses()),
    ]


def raw_sales(rng: random.Random) -> list[dict]:
    def random_sale() -> dict:
        return {
            **{name: rng.choice(values) for name, values in STRING_VALUES.items()},
            **{
                name: rng.choice(AMOUNTS)
                for name in (
                    "tax_5percent",
                    "total",
                    "gross_margin_percent",
                    "gross_income",
                )
            },
            "cogs": rng.choice([*AMOUNTS, 99999999.99, 1e8, -1e15]),
            "unit_price": rng.choice([None, 10.0, 40.0, 40.01, 70.0, 70.01, 100.0]),
            "quantity": rng.choice([-2, 0, 1, 3, 2**31 - 1]),
            "sale_date": rng.choice(VALID_DATES * 2 + INVALID_DATES),
            "rating": rng.choice(RATINGS),
        }

    sales = [random_sale() for _ in range(400)]
    sales += [{**random_sale(), "invoice_id": "offline"} for _ in range(200)]
    sales += rng.choices(sales[:20], k=60)
    sales += [
        {"quantity": 1},
        {"quantity": 1, "customer_type": "Guest"},
        {"quantity": 1, "gender": "Unstated"},
    ]
    sales += [
        {
            "quantity": 1,
            "branch": "Bare",
            "city": "Bare",
            "product_line": "Bare",
            "sale_date": "2024-04-08",
        }
    ]
    sales += [
        {"quantity": 1, "product_line": "Even", "total": x, "gross_income": 1.0}
        for x in (0.1, 0.2, -0.3)
    ]
    sales += [
        {"quantity": 1, "product_line": "Vast", "total": 1e8, "invoice_id": "vast"}
    ]
    src_seqs = rng.sample(range(-50, 10**12), len(sales))
    return [
        {**row, "src_seq": seq, "loaded_at": rng.choice(LOAD_TIMESTAMPS)}
        for row, seq in zip(sales, src_seqs)
    ]


def generate_csv_lines(rng: random.Random) -> list[dict]:
    def format_line(cells: list[str], quote_all: bool = False) -> str:
        escaped = ('"' + cell.replace('"', '""') + '"' for cell in cells)
        return ",".join(
            quoted if quote_all or {",", '"'} & set(cell) else cell
            for cell, quoted in zip(cells, escaped)
        )

    def random_cell(header: str) -> str:
        for name, values in STRING_VALUES.items():
            if SALES_HEADERS[name] == header:
                return rng.choice([*values, "NA", "#N/A N/A", "na", '"', "a\rb"]) or ""
        if header == "Quantity":
            return rng.choice(["1", "+2", "-3", "007", "2147483647", "-2147483648"])
        if header == "Date":
            return rng.choice(CSV_DATES)
        return rng.choice(
            ["", "NaN", "1", "-0.5", "+.5", "5.", "26.145", "1e2", "1.5E-3", "1e8"]
        )

    def build_file(
        headers: list[str], n_lines: int, quote_all: bool = False
    ) -> list[str]:
        records = [
            headers,
            *([random_cell(header) for header in headers] for _ in range(n_lines)),
        ]
        return [format_line(record, quote_all) for record in records]

    def build_line_with(header: str, text: str) -> str:
        return format_line(
            [
                text if name == header else random_cell(name)
                for name in SALES_HEADER_NAMES
            ]
        )

    base_file = build_file(SALES_HEADER_NAMES, 30)
    invalid_cells = {
        "Quantity": ["", "NA", "two", "1.0", " 1", "2147483648", "٣"],
        "Date": [
            "2/30/2024",
            "2024-01-03",
            "1/3/24",
            "13/1/2024",
            "1/3/2024 ",
            "1/1/0000",
        ],
        "Total": [
            "inf",
            "Infinity",
            "1e999",
            "1,5",
            " 1",
            "0x1p3",
            "1d",
            ".",
            "1e",
            "--1",
        ],
    }
    files = [
        base_file,
        base_file,
        build_file(SALES_HEADER_NAMES, 0),
        build_file(SALES_HEADER_NAMES, 20, quote_all=True),
        build_file(rng.sample(SALES_HEADER_NAMES, len(SALES_HEADER_NAMES)), 20),
        build_file(
            ["Note", "", *SALES_HEADER_NAMES, "loaded_at", "Note", 'a "b", c'], 20
        ),
        [format_line([*SALES_HEADER_NAMES, "Quantity"]), base_file[1] + ",many"],
        [
            "﻿" + format_line(SALES_HEADER_NAMES, quote_all=True),
            "",
            base_file[1],
            "",
            "T-1,North,Port,,,Food,1,4",
            "",
        ],
        build_file(
            [name for name in SALES_HEADER_NAMES if name not in ("Payment", "cogs")], 3
        ),
        build_file([name.upper() for name in SALES_HEADER_NAMES], 2),
        [""],
        ["", *base_file[:3]],
        ['"' + base_file[0], base_file[1]],
        [*base_file[:3], *base_file[:2]],
        [
            *base_file[:2],
            'T-1,"broken',
            'T-1,in"side',
            '"T-1"x,North',
            base_file[2] + ",",
            " ",
            ",,,",
        ],
        *(
            [*base_file[:2], build_line_with(header, text)]
            for header, texts in invalid_cells.items()
            for text in texts
        ),
        [
            "big,bigger,none",
            "9223372036854775807,9223372036854775808,NA",
            '"-1",1',
            "1,2,3,4",
        ],
    ]
    file_ids = rng.sample(range(-(2**62), 2**62, 2**40), len(files))
    lines = [
        {"file_id": file_id, "line_no": 7 * position - 3, "line_text": text}
        for file_id, texts in zip(file_ids, files)
        for position, text in enumerate(texts)
    ]
    return rng.sample(lines, len(lines))


def generate_stored_facts(rng: random.Random) -> list[dict]:
    def random_fact() -> dict:
        amount_cols = (
            "unit_price",
            "tax_amount",
            "total_amount",
            "cogs",
            "gross_margin_percent",
            "gross_income",
        )
        return {
            "sale_id": rng.randrange(-5, 120),
            "branch_id": _random_key(rng, STRING_VALUES["branch"]),
            "customer_id": _random_key(rng, ["Member Female", "NormalMale"]),
            "product_id": _random_key(rng, STRING_VALUES["product_line"]),
            "payment_id": _random_key(rng, STRING_VALUES["payment"]),
            "date_id": _random_date(rng),
            "invoice_id": rng.choice(STRING_VALUES["invoice_id"]),
            "quantity": rng.choice([None, -1, 2]),
            **{
                name: rng.choice([None, Decimal("-1.50"), Decimal("26.14")])
                for name in amount_cols
            },
            "rating": rng.choice([None, Decimal("9.2")]),
        }

    facts = [random_fact() for _ in range(150)]
    return [
        {**row, "loaded_at": rng.choice(LOAD_TIMESTAMPS)}
        for row in facts + rng.choices(facts[:15], k=60)
    ]


def generate_stored_invoices(rng: random.Random) -> list[dict]:
    def random_int_key(names: list[str | None]) -> int | None:
        digest = _random_key(rng, names)
        return int(digest[:15], 16) if digest else None

    return [
        {
            "write_seq": seq,
            "invoice_id": rng.choice([*STRING_VALUES["invoice_id"][:12], "offline"]),
            "branch_id": str(random_int_key(STRING_VALUES["branch"]) or ""),
            "customer_id": random_int_key(["Member Female", "NormalMale"]),
            "invoice_date": _random_date(rng),
            "invoice_time": rng.choice(STRING_VALUES["sale_time"]),
            "payment_method_id": rng.choice(
                [None, str(random_int_key(STRING_VALUES["payment"]))]
            ),
            "rating": rng.choice([None, Decimal("4.1")]),
        }
        for seq in rng.sample(range(10**6), 300)
    ]


def generate_stored_branches(rng: random.Random) -> list[dict]:
    return [
        {
            "write_seq": seq,
            "branch_id": _random_key(rng, STRING_VALUES["branch"][:-1]) or "",
            "branch_name": rng.choice(STRING_VALUES["branch"]),
            "city_id": _random_key(rng, STRING_VALUES["city"]),
            "city_name": rng.choice(STRING_VALUES["city"]),
            "region": rng.choice([None, "", "East"]),
            "_version": rng.randrange(3),
        }
        for seq in rng.sample(range(1000), 50)
    ]


def generate_holiday_cache() -> list[dict]:
    entries = [
        ("Frost Eve", "2024-01-03"),
        ("Frost Day", "2023-01-03"),
        ("Leap Day", "2024-02-29"),
        (' Kites, "High" \\ ', "2024-04-06"),
        ("two\nlines", "2024-04-07"),
        ("NA", "2024-04-08"),
        ("Named at first", "2024-05-24"),
        (None, "2024-05-24"),
        ("", "2024-07-15"),
        ("Frost Day", "2024-12-30"),
        ("Unreadable", "2024-6-10"),
        ("Impossible", "2023-02-29"),
        (None, None),
    ]
    rows = [
        dict(zip(specs.HOLIDAY_CACHE.columns, (3 * i - 4, *entry)))
        for i, entry in enumerate(entries)
    ]
    return rows[::-1]


def generate_holiday_responses() -> list[dict]:
    holidays = [
        {"name": ' Fête, "x"\\\n', "date": "2024-05-13", "weekday": {"name": "Monday"}},
        {"name": "", "date": "2024-02-30"},
        {"name": None, "date": "2024-1-3"},
        {"name": "NA"},
        {"name": "NA"},
        {},
        None,
        7,
    ]
    valid_body = json.dumps(
        {"quota": {"holidays": [1]}, "holidays": holidays}, indent=2
    )
    responses = [
        (400, valid_body),
        (200, None),
        (200, ""),
        (200, "<html></html>"),
        (200, valid_body[:-1]),
        (200, valid_body + " trailing"),
        (200, valid_body + "," + valid_body),
        (200, f"[{valid_body}]"),
        (200, "{'holidays': [{'name': 'x'}]}"),
        (399, f"\n {valid_body}\n"),
        (200, json.dumps({"holidays": [{"name": "Later", "date": "2024-01-01"}]})),
        *(
            (200, json.dumps({"holidays": value}))
            for value in (None, [], "none", {"name": "x"})
        ),
        (200, "{}"),
    ]
    request_metadata = {
        "country": "XA",
        "holiday_year": 2024,
        "fetched_at": LOAD_TIMESTAMPS[0],
    }
    rows = [
        {
            "response_id": response_id,
            **request_metadata,
            "http_status": status,
            "body": body,
        }
        for response_id, (status, body) in enumerate(responses)
    ]
    return [{**rows[10], "response_id": -1, "country": "XB"}, *rows[::-1]]


def _random_key(rng: random.Random, names: list[str | None]) -> str | None:
    """Randomly return the MD5 key of one of ``names`` or of an unknown name, or a null or empty key."""
    name = rng.choice([*names, "Closed", None])
    return (
        rng.choice([None, ""])
        if name is None
        else hashlib.md5(name.encode()).hexdigest()
    )


def _random_date(rng: random.Random) -> date | None:
    return rng.choice(
        [None, None, date(2021, 12, 5), *map(date.fromisoformat, VALID_DATES)]
    )
