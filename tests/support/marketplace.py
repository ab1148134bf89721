"""Builders for raw marketplace test tables. All values, including the corrupted ones, are synthetic."""

import csv
import datetime as dt
import random
from decimal import Decimal
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderloom.sources.tables import MONEY_TYPE, TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(18, 2),
}

LINE_ENDINGS = {
    "LF": ("\n",),
    "CRLF": ("\r\n",),
    "LF first": ("\n", "\r\n", "\r\n"),
    "CRLF first": ("\r\n", "\n", "\n"),
}

STATES = ["SP", "SP", "SP", "SP", "RJ", "RJ", "MG", "sp"]
CITIES = [
    "são paulo",
    "sao paulo",
    'vila "nova", sul',
    "two\nlines",
    "a\rb",
    "back\\",
    "#1",
    "\uff5e",
    "\U0001f600",
]
CATEGORIES = [
    "cama",
    "mesa",
    "banho",
    "Cama",
    "livros",
    "bebes",
    "jogos",
    "som",
    "flores",
    "unknown",
]
PAYMENT_TYPES = [
    "credit_card",
    "credit_card",
    "boleto",
    "voucher",
    "debit_card",
    "Voucher",
]
MESSAGES = [
    None,
    None,
    "no_comment",
    "No_Comment",
    'ok, "fine"\r\nthanks \\',
    "\U0001f44d",
    "long " * 2000,
]


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    columns = TABLES[name].columns
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def write_parquet(raw_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the raw tables as Parquet files. Tables missing from ``tables`` are written empty."""
    raw_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), raw_dir / f"raw_{name}.parquet"
        )
    return str(raw_dir)


def write_csv(
    raw_dir: Path,
    tables: dict[str, list[tuple]],
    line_endings: tuple[str, ...] = ("\n",),
) -> str:
    """Write raw CSV files with a byte order mark and unnormalised headers, cycling through ``line_endings``."""
    raw_dir.mkdir(exist_ok=True)
    for name, table in TABLES.items():
        with open(
            raw_dir / f"shop_{name}_dataset.csv", "w", newline="", encoding="utf-8-sig"
        ) as file:
            header = [
                f" {column.replace('_', ' ').title()} " for column in table.columns
            ]
            for row, line_ending in zip(
                [header, *tables.get(name, [])], cycle(line_endings)
            ):
                csv.writer(file, lineterminator=line_ending).writerow(row[::-1])
    return str(raw_dir)


def order(
    order_id: str,
    status: str | None = "delivered",
    purchased: str = "2023-10-02 10:00:00",
    received: str | None = "2023-10-09 10:00:00",
    estimated_delivery: str = "2023-10-20",
) -> tuple:
    """Build a raw order row."""
    return (
        order_id,
        f"customer-{order_id}",
        status,
        purchased,
        None,
        None,
        received,
        estimated_delivery,
    )


class _DirtyDataGenerator(random.Random):
    def gap(self, value):
        return None if self.random() < 0.04 else value

    def text(self, value):
        """Return the value, occasionally padded or replaced by null, a blank or a (possibly padded) null marker."""
        if value is None or self.random() > 0.12:
            return value
        return self.choice(
            [
                None,
                "N/A",
                "",
                " \t",
                " NA ",
                f" {value}",
                f"\u3000{value}\xa0",
                f"{value}\n",
            ]
        )

    def time(self, timestamp: dt.datetime) -> str:
        if self.random() > 0.08:
            return str(timestamp)
        return self.choice(
            [
                timestamp.isoformat(),
                str(timestamp.date()),
                f" {timestamp}\t",
                "2023-02-30",
                "12345",
                "nan",
            ]
        )

    def money(self, scale: float):
        return self.gap(Decimal(round(self.expovariate(1 / scale) * 100) - 50) / 100)

    def repeats(self, rows: list[tuple]) -> list[tuple]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def order(self, index: int) -> tuple:
        purchased = dt.datetime(2023, 9, 3, 0, 30)
        if index:
            purchased += dt.timedelta(seconds=self.randrange(390 * 86400))
        approved = purchased + dt.timedelta(seconds=self.randrange(-3600, 2 * 86400))
        shipped = approved + dt.timedelta(seconds=self.randrange(-7200, 5 * 86400))
        received = shipped + dt.timedelta(
            seconds=round(self.lognormvariate(13.3, 0.9)) - 86400
        )
        estimated_delivery = dt.datetime.combine(
            purchased.date() + dt.timedelta(self.randrange(12, 30)), dt.time()
        )
        status = self.choices(
            ["delivered", "canceled", "shipped", "Delivered"], [30, 2, 2, 1]
        )[0]
        fulfilment_times = [
            self.gap(self.time(timestamp))
            for timestamp in (approved, shipped, received)
        ]
        customer_id = self.choice(
            [f"c{index}"] * 8 + [f" c{index}", "c0", "NULL", "stranger"]
        )
        return (
            f"o{index:04}",
            customer_id,
            self.text(status),
            self.time(purchased),
            *fulfilment_times,
            self.time(estimated_delivery),
        )


def make_dirty_marketplace(
    num_orders: int = 600, seed: int = 7
) -> dict[str, list[tuple]]:
    """Generate all raw tables with key skew: one order, seller and zip prefix each cover about a third of a table."""
    rng = _DirtyDataGenerator(seed)
    base_time = dt.datetime(2024, 3, 1, 12)

    def make_skewed_id(prefix: str, count: int, width: int = 1) -> str | None:
        return rng.text(
            f"{prefix}{0 if rng.random() < 0.33 else rng.randrange(count):0{width}}"
        )

    def make_location() -> tuple:
        return rng.text(rng.choice(CITIES)), rng.text(rng.choice(STATES))

    def make_coordinate(centre: float) -> float | None:
        return rng.choices(
            [centre + rng.gauss(0, 0.5), -centre, None, float("nan")], [20, 1, 1, 1]
        )[0]

    def make_timestamp() -> str | None:
        return rng.gap(rng.time(base_time + dt.timedelta(rng.randrange(-200, 200))))

    def make_product_attribute() -> str | None:
        edge_case = rng.choice(
            ["12 cm", "1,5", "1e2", "+.5", "7.", "inf", "1e999", "3d"]
        )
        return rng.text(edge_case if rng.random() < 0.1 else str(rng.randrange(1, 90)))

    def make_order_item() -> tuple:
        ids = (
            make_skewed_id("o", num_orders + 30, 4),
            rng.gap(rng.randrange(1, 4)),
            make_skewed_id("p", 90),
            make_skewed_id("s", 25),
        )
        return (*ids, make_timestamp(), rng.money(90), rng.money(15))

    def make_payment() -> tuple:
        counters = [rng.gap(rng.randrange(1, 9)) for _ in range(2)]
        payment_type = rng.text(rng.choice(PAYMENT_TYPES))
        return (
            make_skewed_id("o", num_orders + 30, 4),
            counters[0],
            payment_type,
            counters[1],
            rng.money(120),
        )

    def make_review() -> tuple:
        score = rng.gap(rng.choice([1, 2, 3, 4, 4, 5, 5, 5, 5, 5, 6, 0, -1]))
        texts = [rng.text(rng.choice(MESSAGES)) for _ in range(2)]
        return (
            make_skewed_id("r", num_orders),
            make_skewed_id("o", num_orders + 30, 4),
            score,
            *texts,
            make_timestamp(),
            make_timestamp(),
        )

    zip_prefixes = [
        1000 + (0 if rng.random() < 0.33 else rng.randrange(150))
        for _ in range(num_orders)
    ]
    points = [
        (
            rng.gap(prefix),
            make_coordinate(-prefix % 20 - 25),
            make_coordinate(-46),
            *make_location(),
        )
        for prefix in zip_prefixes
    ]
    customers = [
        (
            f"c{i}",
            make_skewed_id("u", num_orders) or "u0",
            1000 + rng.randrange(170),
            *make_location(),
        )
        for i in range(num_orders)
    ]
    products = [
        (
            f"p{i}",
            rng.text(rng.text(rng.choice(CATEGORIES))),
            *[make_product_attribute() for _ in range(7)],
        )
        for i in range(80)
    ]
    extract_times = [dt.datetime(2024, 10, day, 3, 0, 0, 250) for day in (5, 6, 20)] + [
        dt.datetime(2024, 11, 2)
    ]
    updates = [
        (
            i,
            rng.choice(extract_times),
            *rng.order(rng.randrange(num_orders - 4, num_orders + 3)),
        )
        for i in range(25)
    ]
    tables = {
        "orders": [rng.order(i) for i in range(num_orders)],
        "customers": customers,
        "geolocation": points,
        "order_items": [make_order_item() for _ in range(3 * num_orders)],
        "payments": [make_payment() for _ in range(2 * num_orders)],
        "reviews": [make_review() for _ in range(2 * num_orders)],
        "products": products,
        "sellers": [
            (f"s{i}", rng.gap(1000 + 8 * i), *make_location()) for i in range(22)
        ],
        "order_updates": updates,
    }
    translation = [
        ("cama", "bed"),
        ("mesa", "table"),
        ("banho", "bed"),
        ("perfumes", "scents"),
    ]
    return {name: rng.repeats(rows) for name, rows in tables.items()} | {
        "translation": translation
    }
