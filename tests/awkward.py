"""Small random source tables that violate every assumption the schemas do not enforce.

All data, including the malformed CSV lines, is synthetic. Values come from short lists, so ties,
duplicates and boundary values are common. One hot key accounts for a third of all rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from leadtrail.sources.deliveries import DELIVERIES
from tests.builders import (
    archive_rows,
    at,
    change,
    customer,
    feed_record,
    holdout_assignment,
    product,
    touch,
)

# The first sorts before the second by code point, but after it in UTF-16.
WIDE_CHARS = ["\uff5e", "\U0001f3e0"]
EDGE_CASE_STRINGS = [
    "",
    " ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "back\\",
    *WIDE_CHARS,
    "e\u0301",
    "\u00e9",
]

IDS = [f"C{number}" for number in range(70)] + ["c1", "C1 ", "", *WIDE_CHARS]
CAMPAIGNS = ["CMP101", "CMP102", "CMP103", "start", "won"] * 6 + EDGE_CASE_STRINGS
SOURCES = ["google", "meta", "email", "seo", "branch_referral"] * 4 + [
    "Email",
    "",
    "seo > meta",
]
CHANNELS = ["web", "app", "branch"] * 5 + ["Web", "", *WIDE_CHARS]
TOUCH_TYPES = ["impression"] * 6 + ["click"] * 5 + ["lead"] * 2 + ["Lead", ""]
COSTS = [
    None,
    "0",
    "0.000000001",
    "0.002",
    "0.25",
    "2.5",
    "-0.7",
    "12345678901234.123456789",
]
AMOUNTS = [
    None,
    "0",
    "-5",
    "9000",
    "9000.000000001",
    "150000",
    "123456789012.123456789",
]
STAGES = [
    *["account opened", "card opened", "loan applied", "loan approved"] * 3,
    *["mortgage applied", "mortgage approved"] * 2,
    *["card activated", "card approved", "Loan applied", " opened", "account lead"],
]
ANCHOR_DATES = [
    "2024-12-20",
    "2024-12-28",
    "2025-01-01",
    "2025-01-16",
    "2025-02-01",
    "2025-03-01",
]
OFFSETS = [
    timedelta(**{unit: amount})
    for unit, amounts in {
        "microseconds": (-1, 0, 0, 0, 1),
        "minutes": (0, 5, 10, 30, 120),
        "days": (1, 2, 3, 5, 7, 14, 15, 30),
    }.items()
    for amount in amounts
]
BAD_FIELDS = [
    *[
        "",
        '""',
        " ",
        "2025-02-30",
        "2025-1-01",
        "2025-01-01 24:00:00",
        "2025-01-01 23:59:60",
    ],
    *[
        "2025-01-01T00:00:00",
        "1e3",
        "NaN",
        '"0,25"',
        ".5",
        "5.",
        "+1",
        "0.0000000001",
        "9" * 30,
    ],
    *["\u0661", "-0", "007", 'in"side', '"open', "x\ry", "1\u0085"],
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all source tables, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_customer_id() -> str:
        return "C0" if rng.random() < 1 / 3 else choice(IDS)

    def random_timestamp() -> datetime:
        anchor = (
            choice(ANCHOR_DATES)
            if rng.random() < 0.98
            else choice(["1969-12-31", "1900-01-01"])
        )
        return at(anchor) + choice(OFFSETS) + choice(OFFSETS)

    def random_attributes(nullable: bool = False) -> dict:
        null_option = [None] if nullable else []
        return {
            "created": choice(["2024-12-01", "2025-01-01", "2025-02-10", *null_option]),
            "age_band": choice(["18-25", "60+", "60+", "60 +"]),
            "residency": choice(["AD"] * 12 + ["ES"] * 6 + EDGE_CASE_STRINGS[:5]),
            "segment": choice(["mass", "mass", "affluent", "", *null_option]),
        }

    def make_customer() -> dict:
        return customer(random_customer_id(), **random_attributes())

    def make_marketing_event() -> dict:
        details = choice(CAMPAIGNS), choice(CHANNELS), choice(COSTS), choice(SOURCES)
        return touch(
            random_timestamp(),
            random_customer_id(),
            choice(TOUCH_TYPES),
            *details,
            choice(["mobile", "desktop", "a\r\nb"]),
        )

    def make_product_event() -> dict:
        return product(
            random_timestamp(), random_customer_id(), choice(STAGES), choice(AMOUNTS)
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 8
        return rng.sample(rows, len(rows))

    def make_feed(make_row, size: int) -> list[dict]:
        # A redelivered record may have different values from the original.
        arrivals = sorted(
            {(rng.randrange(-5, size), random_timestamp()) for _ in range(size)}
        )
        return add_duplicates(
            [
                feed_record(record_id, loaded_at, make_row())
                for record_id, loaded_at in arrivals
            ]
        )

    def make_change(index: int) -> dict:
        op = choice(["insert", "update", "update", "delete", "Delete"])
        merged_into = choice(IDS) if rng.random() < 0.3 else None
        return change(
            index * 3,
            random_timestamp(),
            op,
            random_customer_id(),
            merged_into,
            **random_attributes(nullable=True),
        )

    def make_csv_line(row: dict) -> str:
        texts = [_csv_text(value) for value in row.values()]
        quote_all = rng.random() < 0.2
        fields = [
            _quoted(text) if quote_all or set(text) & set(',"') else text
            for text in texts
        ]
        if rng.random() < 0.4:
            fields[choice([0, 1, -1])] = choice(BAD_FIELDS)
        fields = choice([fields] * 12 + [fields[:-1], fields + [""], []])
        return ",".join(fields) + choice(["", "", "\r", "\r", "\r\r"])

    def make_archive(make_row) -> list[dict]:
        header = ",".join(make_row())
        first_lines = [header] * 4 + [
            header + "\r",
            "",
            header.upper(),
            "\ufeff" + header,
            header,
        ]
        file_names = [
            "a.csv",
            "a b=c.csv",
            "x/\u00f1*.csv",
            "",
            ".dot",
            "_b",
            "c",
            "d",
            "lost_header",
        ]
        lines_by_file = {
            name: [
                first_line,
                *(make_csv_line(make_row()) for _ in range(rng.randrange(90))),
                header,
            ]
            for name, first_line in zip(file_names, first_lines)
        }
        lines_by_file |= {
            "header_only": [header],
            "lost_header": [header, *lines_by_file["lost_header"]],
        }
        lines_by_file |= {
            "sent_again": lines_by_file["a.csv"],
            "reordered": lines_by_file["a.csv"][::-1],
        }
        rows = archive_rows(lines_by_file)
        rows.remove({"file_name": "lost_header", "line_no": 1, "line_text": header})
        return rng.sample(rows, len(rows))

    row_factories = make_customer, make_marketing_event, make_product_event
    return {
        "raw_customers": add_duplicates([make_customer() for _ in range(170)]),
        "raw_marketing_events": add_duplicates(
            [make_marketing_event() for _ in range(1500)]
        ),
        "raw_product_events": add_duplicates(
            [make_product_event() for _ in range(500)]
        ),
        "new_marketing_events": make_feed(make_marketing_event, 400),
        "new_product_events": make_feed(make_product_event, 150),
        "customer_changes": add_duplicates(
            [make_change(index) for index in range(130)]
        ),
        **{
            delivery.archive.name: make_archive(make_row)
            for delivery, make_row in zip(DELIVERIES, row_factories)
        },
        "trial_assignments": add_duplicates(
            [
                holdout_assignment(
                    n,
                    random_timestamp(),
                    random_customer_id(),
                    choice(CAMPAIGNS),
                    rng.random() < 0.3,
                )
                for n in range(300)
            ]
        ),
        "trial_product_events": add_duplicates(
            [make_product_event() for _ in range(400)]
        ),
    }


def _csv_text(value: object) -> str:
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M:%S}"
    if isinstance(value, Decimal):
        return f"{value:f}"
    return "" if value is None else str(value).replace("\n", " ")


def _quoted(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'
