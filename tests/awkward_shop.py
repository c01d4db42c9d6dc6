"""Generate a small shop dataset that is full of edge cases but satisfies the schema constraints.

All data is synthetic, including the query fragments and the corrupted lines. Each call to ``pick``
returns the first option at least a third of the time, which skews the data towards a hot key.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone
from random import Random

from tillbook.schema import STORED_TABLES, Table

VARIANT_CODES = [
    "mug",
    "Mug",
    "tee-s",
    "tee-m",
    "tee-l",
    "tëe-😀",
    " cap",
    "",
    "a'b%s",
    "pin-1",
    "pin-2",
]
HANDLES = ["ana", "@@Ana ", "\tbo.b_1\n", "JOSÉ", "ΟΔΟΣ", "İz"]
HANDLES += ["e\u0301", "@", " ", "a b", "\u200bx"]
NAMES = [
    "Ana",
    None,
    "",
    "  Bo\u3000",
    'O\'Neil "O"',
    "<b>x</b>",
    "two\nlines",
    "名前",
    "z" * 40_000,
]
REFERENCES = ["cash", "", " R1", "r2", "R3\xa0", "😀", *(f"R{i}" for i in range(120))]
PRICES = ["12.50", "0", "0.01", "6.25", "25", "25.01", "99999999.99"]
STATUSES = ["paid"] * 6 + ["Paid", "paid ", "pending", "picked_up", "picked up", ""]
NOTES = [
    None,
    "",
    "insta_handle: x",
    "insufficient stock",
    "not found in product_variants",
]
DAYS = [date.fromisoformat(text) for text in """
        2025-12-04 1999-12-31 2024-02-29 2024-12-03 2025-02-28 2025-06-30 2025-07-01 2025-09-30
        2025-10-01 2025-12-03 2025-12-17 2025-12-18 2025-12-31 2026-01-01 2026-03-01
    """.split()]
MONTH_STARTS = [datetime(2025, month, 1, tzinfo=timezone.utc) for month in (11, 12, 9)]
TIME_OFFSETS = [
    timedelta(seconds=s, microseconds=m)
    for s in (0, 60, 1800, 86_400)
    for m in (0, 1, -1)
]

# JSON literals by column type, with valid values listed first.
CELL_VALUES_BY_TYPE = {
    "bigint": ["1", "2", "3", "4", "5", "-0", "9223372036854775808", "2.0"],
    "int": ["2", "1", "0", "-1", "2147483648", "3.7", "0.5", "2e1", '" +3 "', '"3.7"'],
    "decimal(10,2)": [
        "4.5",
        "2.675",
        "-0.004",
        "-0.005",
        "1e2",
        "99999999.995",
        '"1e2"',
        '"4,50"',
    ],
    "decimal(5,4)": ["0.5", "1", "1.00004", "1.00005", "0.00004", "10"],
    "boolean": ["false", "true", "0"],
    "date": [
        *('"2025-03-01"', '"2025-03-02"'),
        *('"2025-3-1"', '"20250301"', '"2025-11-31"', "20250301"),
    ],
    "timestamp": [
        '"2025-03-01T23:30:00-05:00"',
        '"2025-03-01T00:00:00.5Z"',
        '"2025-03-01T10:00:00"',
    ],
    "string": [
        '"paid"',
        '"a"',
        '"b"',
        '"c"',
        '"A"',
        '"a "',
        '""',
        '"\\u0061"',
        '"picked_up"',
    ],
}
MISTYPED_CELL_VALUES = ["null", '"n/a"', "[]", "[1]", '{"a":1}', "true", "7"]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "7",
    "[{}]",
    '{"id":1',
    '{"id":1} x',
    "{'id':1}",
    '{"id":NaN}',
]


class _RandomDataGenerator(Random):
    def pick(self, options):
        return options[0] if self.random() < 1 / 3 else self.choice(options)

    def table(self, n_rows: int, **columns) -> list[dict]:
        """Generate rows with sparse ids that exceed the 32-bit range.

        Each column is either a list of values to sample from or a function of the row index.
        """
        ids = self.sample(range(-5, 2**40, 2**29 + 1), n_rows)
        return [
            {
                "id": row_id,
                **{
                    name: spec(i) if callable(spec) else self.pick(spec)
                    for name, spec in columns.items()
                },
            }
            for i, row_id in enumerate(ids)
        ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    tables: dict[str, list[dict]] = {}

    def get_parent_ids(name: str) -> list[int]:
        return [row["id"] for row in tables[name][:-1]]

    tables["stakeholders"] = rng.table(5, name=["Kim", "Kim", "kim", "Zoë"])
    tables["product_categories"] = rng.table(4, name=lambda i: "aBc"[:i])
    tables["profit_splits"] = rng.table(
        9,
        stakeholder_id=get_parent_ids("stakeholders"),
        ratio=["0.3333", "1", "0.0001", "0.5"],
        effective_from=lambda i: DAYS[i + 2],
        effective_to=lambda i: None if i > 6 else DAYS[i + 3] - timedelta(i % 4 == 1),
    )
    tables["products"] = rng.table(
        7,
        name=["Tee", "tee", "Écharpe", "", "\uffee", "😀"],
        category_id=get_parent_ids("product_categories"),
        description=NAMES,
        base_price=PRICES,
        procurement_price=PRICES,
    )
    tables["product_variants"] = rng.table(
        len(VARIANT_CODES),
        variant_id=lambda i: VARIANT_CODES[i],
        product_id=get_parent_ids("products"),
        size=["M", None, "", "S", "L", "m", "XXL"],
        current_stock=[40, 0, 3, 4, 15, 10**9],
    )
    tables["customers"] = rng.table(
        9, customer_name=NAMES, insta_handle=lambda i: HANDLES[i]
    )
    tables["shop_orders"] = rng.table(
        120,
        order_id=lambda i: 995 + i + i // 20,
        customer_id=get_parent_ids("customers"),
        order_date=DAYS,
        status=["picked_up", "paid", "pending"],
        paypal_reference=lambda i: f"R{i}" if i % 8 == 1 else None,
    )
    tables["order_items"] = rng.table(
        600,
        order_id=get_parent_ids("shop_orders"),
        variant_id=get_parent_ids("product_variants"),
        quantity=[1, 2, 3, 40],
        unit_price=PRICES,
    )
    tables["restock_log"] = rng.table(
        70,
        variant_id=get_parent_ids("product_variants"),
        restocked_at=DAYS,
        quantity_added=[60, 1, 200],
    )

    def generate_timestamp(_: int) -> datetime:
        return rng.pick(MONTH_STARTS) + rng.pick(TIME_OFFSETS)

    entry_values = {
        "customer_name": NAMES,
        "insta_handle": HANDLES + [f"buyer{i}" for i in range(60)],
        "order_date": DAYS,
        "paypal_reference": REFERENCES,
        "variant_id": VARIANT_CODES * 3
        + [" mug\x1f", "MUG", "tee", "pin-3", "tëe-x", "nothing-like-it"],
        "quantity": [1, 2, 5],
        "unit_price": PRICES,
    }
    tables["order_entry"] = rng.table(
        600,
        **entry_values,
        status=STATUSES,
        processed=[False, True],
        error_note=NOTES,
        created_at=generate_timestamp,
    )
    tables["order_entry"][0]["quantity"] = tables["order_items"][0]["quantity"] = (
        2**31 - 1
    )

    unvalidated_values = {
        name: [*options, *options, None] for name, options in entry_values.items()
    }
    unvalidated_values["quantity"].append(0)
    unvalidated_values["unit_price"].append("-0.01")
    requests = rng.table(200, **unvalidated_values, submitted_at=generate_timestamp)
    for request in requests:
        request["request_id"] = request.pop("id")
    tables["intake_requests"] = requests + [rng.pick(requests) for _ in range(150)]

    tables["status_changes"] = [
        {"order_id": rng.pick(range(990, 1100)), "status": rng.pick(STATUSES)}
        for _ in range(90)
    ]
    tables["deliveries"] = [
        {
            "variant_id": rng.pick(unvalidated_values["variant_id"]),
            "quantity_added": rng.pick(unvalidated_values["quantity"]),
        }
        for _ in range(40)
    ]
    tables["export_lines"] = [
        *(
            {"sheet": "linked_entry", "body": _generate_linked_body(rng, entry_values)}
            for _ in range(400)
        ),
        *(
            {"sheet": table.name, "body": _generate_dump_body(rng, table)}
            for table in STORED_TABLES * 40
        ),
        {"sheet": "notes", "body": '{"id":1}'},
    ]
    return tables


def _generate_dump_body(rng: _RandomDataGenerator, table: Table) -> str | None:
    return _build_json_body(
        rng,
        {
            field.name: rng.pick(CELL_VALUES_BY_TYPE[field.type])
            for field in table.fields
        },
    )


def _generate_linked_body(
    rng: _RandomDataGenerator, entry_values: dict[str, list]
) -> str | None:
    variant_code = rng.pick(entry_values["variant_id"])
    links = [
        [variant_code, "other"],
        variant_code,
        [{"display_value": variant_code}],
        [{}],
        [{"display_value": None}],
    ]
    timestamps = [
        '"2025-10-07T00:00:00+02:00"',
        '"2025-10-07 23:59"',
        '"2025-10-07T24:00"',
        '"2025"',
    ]
    names = ["Ana", None, " reunion ", "a <3", "<\n>", "drop-off", "<b>x</b>", "a--b"]
    return _build_json_body(
        rng,
        {
            "customer_name": json.dumps(rng.pick(names)),
            "insta_handle": json.dumps(rng.pick(entry_values["insta_handle"])),
            "order_date": rng.pick(timestamps + CELL_VALUES_BY_TYPE["date"]),
            "paypal_reference": json.dumps(rng.pick(entry_values["paypal_reference"])),
            "variant_id": json.dumps(rng.pick(links)),
            "quantity": rng.pick(CELL_VALUES_BY_TYPE["int"]),
            "unit_price": rng.pick(CELL_VALUES_BY_TYPE["decimal(10,2)"]),
            "status": json.dumps(rng.pick(STATUSES)),
            "processed": rng.pick(["0", "2", "true", '"1"', "1", "1.0"]),
            "Quantity": "-5",
        },
    )


def _build_json_body(rng: _RandomDataGenerator, cells: dict[str, str]) -> str | None:
    if rng.random() < 0.05:
        return rng.choice(MALFORMED_BODIES)
    fields = (
        f'"{name}":{rng.choice(MISTYPED_CELL_VALUES) if rng.random() < 0.02 else text}'
        for name, text in cells.items()
        if rng.random() > 0.04
    )
    return "{" + ",".join(fields) + "}"
