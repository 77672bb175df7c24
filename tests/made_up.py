"""Synthetic extracts for tests. All people, addresses and malformed files are fictitious."""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table
from tillstone import schemas

EXTRACT_SCHEMAS = {
    **{f"bronze_{table}": schema for table, schema in schemas.BRONZE.items()},
    **{f"incoming_{table}": schema for table, schema in schemas.INCOMING.items()},
    "ingest_control": schemas.INGEST_CONTROL,
    "source_files": schemas.SOURCE_FILES,
}

EDGE_CASE_IDS = [None, None, 0, -7, 2**31 - 1, 2**31, -(2**31) - 1, 2**63 - 1, -(2**63)]
EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "\t",
    " pad ",
    'say "hi", ok',
    "two\nlines\r\n",
    "null",
    "\\N",
    "#1",
    "Ünï 😀",
    "é" * 300,
]
EDGE_CASE_DATES = [
    None,
    "",
    "2025",
    "2025-02-30",
    "2025-1-5",
    " 2025-03-01\t",
    "2025-03-01T99",
    "2026-01-02",
    "2031-01-01",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    " ",
    "soon",
    "2025-12-20",
    "2025-12-20T06:00:00.5",
    "2025-12-20 24:00:00",
    "1969-12-31 23:59:59",
]
EDGE_CASE_QUANTITIES = [
    None,
    "",
    "0",
    "-1",
    "+2",
    " 3\n",
    "1.0",
    "1e1",
    "٣",
    "2147483647",
    "2147483648",
]
EDGE_CASE_PRICES = [
    None,
    " ",
    "0",
    "-4.50",
    "0.004",
    "0.005",
    ".5",
    "5.",
    "1,50",
    "NaN",
    "99999999.99",
    "99999999.995",
]

REGIONS = [
    (1, " North ", "Aland"),
    (2, "South", "Aland "),
    (3, "East", "Beland"),
    (3, "Far East", "Aland"),
    (4, "West", "Beland"),
    (4, "West", "Beland"),
    (5, "  ", "Beland"),
    (6, "Nowhere", None),
    (None, "Unassigned", "Aland"),
    (0, "x" * 101, "\t"),
    (2**31, "Overseas", "Celand"),
]

INVALID_PRODUCTS = [
    (21, None, "Toys", "3.00", None),
    (22, "Mat", "  ", "-1", None),
    (22, "Mat", "  ", "-1", None),
    (22, "Mat", "Garden", "0.004", None),
    (23, "Hose", "Garden", "free", None),
    (23, "Red Hose", None, None, None),
]

# A valid customer whose orders straddle both the run date and the last batch date.
REPEAT_CUSTOMER = (500, "Cy", "Moor", None, 2, "2025-12-01", "2025-12-01")
LAST_ORDERS = [
    (order_id, REPEAT_CUSTOMER[0], order_date, "Open", "2025-12-27")
    for order_id, order_date in enumerate(
        ["2025-12-31", "2026-01-01", "2026-01-03", "2026-01-04"], 301
    )
]

CONTROL_ROWS = [
    (
        "customers",
        "CSV",
        "crm_customers.csv",
        " Modified_Date ",
        "crm/customers",
        "Full",
        True,
    ),
    (
        "customers",
        "CSV",
        "crm_customers.csv",
        "signup_date",
        "crm/by signup",
        "Full",
        True,
    ),
    ("orders", "CSV", "till's orders.csv", "modified_date", "till/all", "Full", True),
    ("OrderDetails", "CSV", "lines=1%.csv", "no_such_column", "till/all", "Full", True),
    ("products", "CSV", "products.csv", "modified_date", "catalog", "Full", True),
    (
        "products",
        "CSV",
        "repriced.csv",
        "modified_date",
        "catalog/repriced",
        "Incremental",
        True,
    ),
    ("regions", "CSV", "regions.csv", None, "geo", "Full", True),
    ("regions", "CSV", "regions.csv", None, "geo", "Full", True),
    ("orders", "CSV", "archive.csv", "modified_date", "archive", "Full", False),
    ("orders", "csv", "archive.csv", "modified_date", "archive", "Full", True),
    ("kiosk", "CSV", "never_sent.csv", "modified_date", "kiosk", "Full", True),
]

# Maps each source file to the table whose records it contains.
SOURCES = {
    "crm_customers.csv": "customers",
    "till's orders.csv": "orders",
    "lines=1%.csv": "order_details",
    "products.csv": "products",
    "repriced.csv": "products",
    "regions.csv": "regions",
    "archive.csv": "orders",
    "unlisted.csv": "orders",
}


def write_extracts(folder: Path, **tables: list[tuple]) -> str:
    """Write all extracts to `folder` as Parquet, using an empty table for any not provided."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in EXTRACT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_extracts(seed: int) -> dict[str, list[tuple]]:
    """Generate small tables with far higher rates of invalid values, ties and duplicates than real data."""
    generator = _TestDataGenerator(seed)
    tables = {
        "bronze_regions": REGIONS,
        "bronze_products": generator.many("products", 30) + INVALID_PRODUCTS,
        "incoming_products": generator.many("products", 10),
        "ingest_control": CONTROL_ROWS,
        "source_files": generator.files(90),
    }
    tables["incoming_products"] += tables["bronze_products"][8:]
    for table, count in (("customers", 120), ("orders", 400), ("order_details", 2000)):
        tables[f"bronze_{table}"] = generator.many(table, count)
    tables["bronze_customers"].append(REPEAT_CUSTOMER)
    tables["bronze_orders"] += LAST_ORDERS
    generator.growth = 1.2
    for table, count in (("customers", 60), ("orders", 150), ("order_details", 400)):
        tables[f"incoming_{table}"] = [
            (*row, generator.choice([0, 2, 7])) for row in generator.many(table, count)
        ]
    return tables


class _TestDataGenerator(random.Random):
    growth = 1.0

    def many(self, table: str, count: int) -> list[tuple]:
        rows = [getattr(self, table)() for _ in range(count)]
        rows += self.choices(rows, k=count // 10)
        self.shuffle(rows)
        return rows

    def regions(self) -> tuple:
        return self.choice(REGIONS)

    def customers(self) -> tuple:
        return (
            self.id(70),
            self.mostly(
                self.choice(["Ann", "ANN ", "Anne", "Änn", "Bo"]), EDGE_CASE_TEXTS
            ),
            self.mostly(self.choice(["Lee", "Leo", "Le", "Marsh"]), EDGE_CASE_TEXTS),
            self.mostly(
                self.choice([str.lower, str.upper])(
                    f"user{self.randrange(90)}@example.com"
                ),
                EDGE_CASE_TEXTS,
            ),
            self.mostly(self.choice([1, 1, 1, 2, 2, 3, 4, 5, 9]), EDGE_CASE_IDS),
            self.mostly(self.choice(["2024-01-31", "2025-06-01"]), EDGE_CASE_DATES),
            self.time(),
        )

    def products(self) -> tuple:
        name, category = self.choice(
            [
                ("Red Ball", "Toys"),
                ("Kite", " toys"),
                ("Red Rake", "Garden"),
                ("Tea", "Café"),
            ]
        )
        return (
            self.id(20),
            self.mostly(name, EDGE_CASE_TEXTS),
            self.mostly(category, EDGE_CASE_TEXTS),
            self.price(),
            self.time(),
        )

    def orders(self) -> tuple:
        order_date = date(2025, 12, 31) - timedelta(
            self.choice([0, 28, 90, 364, 600]) + self.randrange(8)
        )
        status = self.choice(["Open", "Shipped", " OPEN ", "Cancelled"])
        return (
            self.id(300),
            self.id(75),
            self.mostly(str(order_date), EDGE_CASE_DATES),
            self.mostly(status, EDGE_CASE_TEXTS),
            self.time(),
        )

    def order_details(self) -> tuple:
        order_id = self.id(self.choice([30, 310]))
        quantity = self.mostly(str(self.randint(1, 4)), EDGE_CASE_QUANTITIES)
        return self.id(4000), order_id, self.id(24), quantity, self.price(), self.time()

    def files(self, count: int) -> list[tuple]:
        contents = [
            (source, self.csv_text(SOURCES[source]))
            for source in self.choices(list(SOURCES), k=count)
        ]
        contents += self.choices(contents, k=count // 5)
        return [
            (index - 3, source, date(2025, 12, self.randint(29, 31)), text)
            for index, (source, text) in enumerate(contents)
        ]

    def csv_text(self, table: str) -> str:
        columns = schemas.BRONZE[table].names
        edge_case_headers = [
            columns[::-1],
            columns[1:],
            [*columns, "extra"],
            ["", *columns, columns[0], "a.b`c", "_file_id", "Größe"],
        ]
        header = self.choice([columns, self.choice(edge_case_headers)])
        records = [
            dict(zip(columns, row)) for row in self.many(table, self.randint(0, 25))
        ]
        lines = [
            self.csv_line(self.mostly(name, [f" {name.upper()} "]) for name in header)
        ]
        lines += [
            self.csv_line(record.get(name, "12") for name in header)
            for record in records
        ]
        text = self.mostly("", ["\N{BOM}", "\N{BOM}\r\n\n"]) + self.choice(
            ["\n", "\r\n"]
        ).join(lines)
        return self.mostly(text + "\n", ["", "\N{BOM}", text, text + "\r", text[:-9]])

    def csv_line(self, values) -> str:
        fields = ["" if value is None else str(value) for value in values]
        line = ",".join(
            '"' + f.replace('"', '""') + '"' if "," in f or self.random() < 0.1 else f
            for f in fields
        )
        return self.mostly(
            line,
            ["", " ", line + ",", line + '"', f'"a"b,{line}', line.partition(",")[2]],
        )

    def id(self, cardinality: int) -> int | None:
        return self.mostly(
            self.randint(1, round(cardinality * self.growth)), EDGE_CASE_IDS
        )

    def price(self) -> str | None:
        return self.mostly(
            self.choice(["2", "9.99", "10.00", "10.005", "50.00", "50.01"]),
            EDGE_CASE_PRICES,
        )

    def time(self) -> str | None:
        day = self.choice(
            ["2024-05-05", "2025-12-03", "2025-12-13", "2025-12-20", "2025-12-27"]
        )
        return self.mostly(
            f"{day} {self.choice(['00:00:00', '06:00:00', '23:59:59.999999'])}",
            EDGE_CASE_TIMESTAMPS,
        )

    def mostly(self, default, edge_cases: list):
        return default if self.random() < 0.88 else self.choice(edge_cases)
