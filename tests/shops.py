"""Small shop datasets for tests. All names, addresses and invalid values are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tillbook.schemas import AMOUNT_TYPE, PRICE_TYPE, TABLES

SCHEMAS = {
    name: schema
    for table in TABLES.values()
    for name, schema in [
        (table.shop_name, table.schema),
        (table.staged_name, table.staged_schema),
        (table.log_name, table.log_schema),
        (table.corrections_name, table.corrections_schema),
    ]
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "double": pa.float64(),
    PRICE_TYPE: pa.decimal128(10, 2),
    AMOUNT_TYPE: pa.decimal128(31, 2),
}


def _create_arrow_table(rows, ddl_schema: str) -> pa.Table:
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, ddl_schema.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark, rows, schema: str):
    """Create a DataFrame via Arrow so that, unlike one built from a list, it needs no Python worker to read."""
    return spark.createDataFrame(_create_arrow_table(rows, schema), schema)


def write_shop_tables(output_dir, **tables) -> str:
    """Write all sixteen tables as Parquet. Tables that are not provided are written empty."""
    assert set(tables) <= set(SCHEMAS)
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _create_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def timestamp_at_hour(hours: float) -> datetime:
    """Return the timestamp the given number of hours after 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


MINI_SHOP = {
    "shop_customers": [
        (1, "Ada Test", "ada@example.com", "Northtown", date(2023, 1, 1)),
        (2, 'Bo "B" O\'Test, Jr', "bo@example.com", None, date(2023, 2, 1)),
        (
            3,
            "Cy Test",
            "cy@example.com",
            "Southtown",
            date(2023, 3, 1),
        ),  # only a cancelled order
        (4, "Di Test", "di@example.com", "Northtown", date(2023, 4, 1)),  # no orders
        (
            5,
            "Ed Test",
            "ed@example.com",
            "Easttown",
            date(2023, 5, 1),
        ),  # only a line over the quantity limit
        (
            6,
            "Ada Test",
            "ada2@example.com",
            "Northtown",
            date(2023, 6, 1),
        ),  # same name as customer 1
    ],
    "shop_products": [
        (1, "Hammer", "Tools", Decimal("10.00")),
        (2, "Atlas", "Maps", Decimal("25.00")),
        (3, "Peg", "Camping", Decimal("0.10")),
        (4, "Wrench", "Tools", Decimal("20.00")),
    ],
    "shop_orders": [
        (1, 1, date(2024, 1, 1), "completed"),  # spans two categories
        (2, 1, date(2024, 1, 2), "shipped"),
        (3, 1, date(2024, 1, 3), "cancelled"),
        (4, 2, date(2024, 1, 4), "processing"),
        (5, 3, date(2024, 1, 5), "cancelled"),
        (6, 5, date(2024, 1, 6), "completed"),
        (7, 6, date(2024, 1, 7), "completed"),  # two categories tie on revenue
        (8, 1, date(2024, 1, 8), "completed"),  # no order lines
        (
            9,
            2,
            date(2024, 1, 9),
            "completed",
        ),  # its only line is excluded by the quantity limit
        (10, 1, date(2024, 1, 10), "processing"),
    ],
    "shop_order_items": [
        (1, 1, 1, 1),
        (2, 1, 2, 1),
        (3, 2, 4, 1),
        (4, 3, 2, 4),
        (5, 4, 3, 100),
        (6, 4, 2, 101),
        (7, 5, 1, 2),
        (8, 6, 1, 500),
        (9, 7, 1, 5),
        (10, 7, 2, 2),
        (11, 9, 4, 101),
        (12, 10, 3, 3),
    ],
}
MINI_SUMMARY = [
    (1, "Ada Test", "Northtown", 3, Decimal("55.30"), 55.3 / 3, "Tools"),
    (2, 'Bo "B" O\'Test, Jr', None, 1, Decimal("10.00"), 10.0, "Camping"),
    (6, "Ada Test", "Northtown", 1, Decimal("100.00"), 100.0, "Maps"),
]

EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    "NULL",
    "null",
    "\\N",
    'say "hi"',
    '"',
    '""',
    "a,b",
    "back\\slash",
    "ends in \\",
    '\\"',
    "two\nlines",
    "\n",
    "\n\nblank\n\n",
    "dos\r\nline",
    "lone\rreturn",
    "tab\there",
    "#hash",
    "\x00",
    "nul\x00,\x1a\x85\u2028\uffff",
    "\r",
    "\ufeffmark",
    "é",
    "e\u0301",
    "ｚ",
    "\U0001f6d2",
]
_STATUSES = ["completed"] * 6 + [
    "shipped",
    "processing",
    "processing",
    "cancelled",
    "cancelled",
    "Cancelled",
    "cancelled ",
    "",
]
_QUANTITIES = [1] * 8 + [2, 2, 2, 3, 5, 6, 10, 40, 100, 101, 600, 2**31 - 1]
_PRICES = [
    Decimal(text)
    for text in ("0.01", "5.00", "5.00", "10.00", "10.00", "12.34", "99999999.99")
]
_CATEGORIES = ["Tools", "tools", "Tools ", "Édition", "ｚ", "\U0001f6d2", "", 'a,"b"\n']
_CITIES = [
    None,
    None,
    "",
    "Northtown",
    "Northtown",
    "northtown",
    "Northtown ",
    "é",
    "e\u0301",
    "É",
]
_EMAILS = ["u{}@example.com", " U{}@example.com", "ü{}@example.com", "Ü{}@example.com"]
_DATE_TEXT = ["2024-02-29", " 2024-03-07 ", "0001-01-01", "9999-12-31", "1582-10-10"]
_BAD_DATE_TEXT = [
    "2023-02-29",
    "2024",
    "2024-3-7",
    "0000-01-01",
    "2024-03-07\n",
    "\t2024-03-07",
    "2024-03-07T00",
    "",
    None,
]
_PRICE_TEXT = [
    "12.50",
    " 3 ",
    "1.005",
    ".5",
    "5.",
    "+7",
    "1.25e1",
    "125E-2",
    "99999999.99",
]
_BAD_PRICE_TEXT = [
    "0",
    "0.004",
    "-3",
    "99999999.995",
    "12,50",
    "NaN",
    "1e",
    "1.5d",
    "٣",
    "4\n",
    "",
    None,
]
_QUANTITY_TEXT = ["1", "2", "007", "+3", " 4 ", "100", "101", "2147483647"]
_BAD_QUANTITY_TEXT = [
    "0",
    "-2",
    "-2147483648",
    "2147483648",
    "2.5",
    "1e1",
    "٣",
    "5\n",
    "\t5",
    "",
    None,
]


def generate_edge_case_shop(seed: int) -> dict[str, list[tuple]]:
    """Generate schema-valid shop data with orphan foreign keys, ties, edge-case strings, hot keys and extreme IDs."""
    rng = random.Random(seed)
    sizes = {"customers": 90, "products": 30, "orders": 500, "order_items": 1500}
    ids = {
        name: [-3, 0, *rng.sample(range(1, 4 * size), size - 4), 2**31 + 5, 2**40]
        for name, size in sizes.items()
    }

    def sample_id(name):
        """Sample an ID for the table, skewed toward one hot key and occasionally nonexistent."""
        return rng.choices(
            [ids[name][2], rng.choice(ids[name]), 10**6 + rng.randrange(3)], [15, 80, 5]
        )[0]

    def sample_date():
        start_date = rng.choice(
            [date(2023, 11, 20), date(2024, 5, 25), date(2024, 9, 10)]
        )
        return start_date + timedelta(rng.randrange(0, 110, 2))

    value_factories = {
        "customers": lambda: (
            rng.choice([*EDGE_CASE_STRINGS, "Ada", " ADA"]),
            rng.choice(_EMAILS).format(rng.randrange(50)),
            rng.choice(_CITIES),
            sample_date(),
        ),
        "products": lambda: (
            rng.choice(EDGE_CASE_STRINGS),
            rng.choice(_CATEGORIES),
            rng.choice(_PRICES),
        ),
        "orders": lambda: (
            sample_id("customers"),
            sample_date(),
            rng.choice(_STATUSES),
        ),
        "order_items": lambda: (
            sample_id("orders"),
            sample_id("products"),
            rng.choice(_QUANTITIES),
        ),
    }
    shop = {
        f"shop_{name}": [(key, *value_factories[name]()) for key in ids[name]]
        for name in sizes
    }
    _add_duplicate_orders(shop, rng)
    for name, table in TABLES.items():
        shop[table.log_name] = _generate_change_log(
            rng, name, lambda name=name: (sample_id(name), *value_factories[name]())
        )
    return {**shop, **_generate_staged_rows(rng, sample_id)}


def generate_invalid_shop(seed: int) -> dict[str, list[tuple]]:
    """Generate edge-case shop data that fails the summary checks, with non-positive amounts and boundary dates."""
    rng = random.Random(seed)
    shop = generate_edge_case_shop(seed)

    def inject_values(table_name, column_index, values):
        rows = [list(row) for row in shop[table_name]]
        for row in rng.sample(rows, len(rows) // 4):
            row[column_index] = rng.choice(values)
        shop[table_name] = rows

    inject_values("shop_products", 3, [Decimal("0.00"), Decimal("-5.00")])
    inject_values("shop_order_items", 3, [0, -1, -2, -(2**31)])
    inject_values(
        "shop_orders",
        2,
        [date(1, 1, 1), date(1582, 10, 10), date(1969, 12, 31), date(9999, 12, 31)],
    )
    return shop


def _add_duplicate_orders(shop, rng) -> None:
    """Duplicate sampled orders under new IDs, some more than once. Every fifth copy also repeats one order line."""
    for copy_index, (order_id, *details) in enumerate(
        rng.choices(shop["shop_orders"][3:25], k=30)
    ):
        copy_id = 10**7 + copy_index
        lines = [line[2:] for line in shop["shop_order_items"] if line[1] == order_id]
        lines += lines[:1] if copy_index % 5 == 0 else []
        shop["shop_orders"].append((copy_id, *details))
        shop["shop_order_items"] += [
            (copy_id * 100 + index, copy_id, *line)
            for index, line in enumerate(reversed(lines))
        ]


def _generate_change_log(rng, table_name, generate_row) -> list[tuple]:
    """Generate CDC events, some late or duplicated, on a six-hour grid so that many tie or hit a time boundary."""
    first_hour = -24 * 420 if table_name == "products" else 0
    changes = []
    for _ in range(80 if table_name == "products" else 300):
        hour = rng.randrange(first_hour, 24 * 4, 6) + rng.choice([0, 0, 24 * 14])
        delay = rng.choice([0, 0, 0, 1, 24, 25, 240, -100])
        changes.append(
            (
                rng.choice(["insert", "insert", "update", "update", "delete"]),
                timestamp_at_hour(hour),
                timestamp_at_hour(hour + delay),
                *generate_row(),
            )
        )
    log = [
        (seq, *change)
        for seq, change in enumerate(
            sorted(changes, key=lambda change: change[2]), start=1
        )
    ]
    return log + rng.sample(log, 20)


def _generate_staged_rows(rng, sample_id) -> dict[str, list[tuple]]:
    def sample_value(valid_values, invalid_values):
        return rng.choice(invalid_values if rng.random() < 0.08 else valid_values)

    def sample_text(max_length):
        return sample_value(
            [*EDGE_CASE_STRINGS, "\U0001f6d2" * max_length],
            [None, "x" * (max_length + 1), "x" * max_length + " "],
        )

    def sample_nullable_id(name):
        return sample_value([sample_id(name)], [None])

    def sample_email():
        return sample_value(
            [f"u{rng.randrange(300)}@example.com"], [None, "", "x" * 151]
        )

    table_specs = {
        "customers": (
            250,
            lambda: (
                sample_text(100),
                sample_email(),
                sample_text(50),
                sample_value(_DATE_TEXT, _BAD_DATE_TEXT),
            ),
        ),
        "products": (
            200,
            lambda: (
                sample_text(150),
                sample_text(50),
                sample_value(_PRICE_TEXT, _BAD_PRICE_TEXT),
            ),
        ),
        "orders": (
            700,
            lambda: (
                sample_nullable_id("customers"),
                sample_value(_DATE_TEXT, _BAD_DATE_TEXT),
                sample_value(_STATUSES, [None, "x" * 21]),
            ),
        ),
        "order_items": (
            900,
            lambda: (
                sample_nullable_id("orders"),
                sample_nullable_id("products"),
                sample_value(_QUANTITY_TEXT, _BAD_QUANTITY_TEXT),
            ),
        ),
    }
    staged = {
        f"staged_{name}": [
            (
                row_id,
                rng.randrange(size // 2),
                sample_nullable_id(name),
                *generate_values(),
            )
            for row_id in rng.sample(range(3 * size), size)
        ]
        for name, (size, generate_values) in table_specs.items()
    }
    corrections = {
        TABLES[name].corrections_name: [
            (
                correction_id,
                rng.randrange(3 * size),
                rng.choice([None, sample_nullable_id(name), 10**6 + correction_id]),
                *generate_values(),
            )
            for correction_id in range(size)
        ]
        for name, (size, generate_values) in table_specs.items()
    }
    return staged | corrections
