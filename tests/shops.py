"""Test helpers to write small shop datasets to Parquet and read data back as Python values."""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillbook.schema import RAW_TABLES, STORED_TABLES, InsertTimeDefault, Field, Table

TABLES = {table.name: table for table in STORED_TABLES + RAW_TABLES}
NOON = datetime(2025, 10, 15, 12, tzinfo=timezone.utc)

# Maps each column type to its Arrow type and the fallback value for omitted non-nullable columns.
_TYPES = {
    "bigint": (pa.int64(), 1),
    "int": (pa.int32(), 1),
    "string": (pa.string(), "x"),
    "boolean": (pa.bool_(), False),
    "date": (pa.date32(), NOON.date()),
    "timestamp": (pa.timestamp("us", "UTC"), NOON),
    "decimal(10,2)": (pa.decimal128(10, 2), 10),
    "decimal(5,4)": (pa.decimal128(5, 4), 1),
}


def write_shop_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to Parquet, numbering rows from 1 and filling in omitted columns."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES.keys() | tables.keys():
        pq.write_table(
            to_arrow_table(TABLES[name], tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def to_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    rows_with_ids = [
        {table.columns[0]: row_id, **row} for row_id, row in enumerate(rows, start=1)
    ]
    assert all(row.keys() <= set(table.columns) for row in rows_with_ids)
    return pa.table(
        {
            field.name: pa.array(
                [_value(field, row) for row in rows_with_ids], _TYPES[field.type][0]
            )
            for field in table.fields
        }
    )


def _value(field: Field, row: dict):
    if field.name in row or field.nullable:
        value = row.get(field.name)
    elif field.default is None or isinstance(field.default, InsertTimeDefault):
        value = _TYPES[field.type][1]
    else:
        value = field.default
    return (
        Decimal(value)
        if value is not None and field.type.startswith("decimal")
        else value
    )


def make_variants(**stock_by_code: int) -> list[dict]:
    """Build variant rows from a mapping of variant code to current stock."""
    return [
        {"variant_id": code, "current_stock": units}
        for code, units in stock_by_code.items()
    ]


def make_line(
    reference: str | None,
    variant_code: str | None,
    quantity: int | None = 1,
    **overrides,
) -> dict:
    """Build a row for a staging line or an intake request."""
    fields = {
        "paypal_reference": reference,
        "variant_id": variant_code,
        "quantity": quantity,
    }
    return {"insta_handle": "ana", "unit_price": 10, **fields, **overrides}


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table's rows from a plain Parquet directory."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def column(df, name: str, order_by: str = "id") -> list:
    """Collect the values of one column, sorted by the `order_by` column."""
    return [
        row[name] for row in sorted(collect_records(df), key=lambda row: row[order_by])
    ]


def bag(rows) -> Counter:
    """Return DataFrame or list rows as a multiset, rounding floats to nine significant digits."""
    return Counter(
        map(_round_if_float, rows if isinstance(rows, list) else collect_records(rows))
    )


def _round_if_float(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_round_if_float, value))
    return round(float(f"{value:.9g}"), 12) if isinstance(value, float) else value


def query_duckdb(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query over the tables in a plain Parquet directory and return its rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        result = connection.execute(sql)
        column_names = [name for name, *_ in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def read_json_document(output_dir: str):
    """Concatenate a directory's part files in order and parse them as one JSON document."""
    part_files = sorted(
        Path(output_dir).glob("part-*"), key=lambda p: int(re.search(r"\d+", p.name)[0])
    )
    return json.loads(
        "".join(part.read_text() for part in part_files), parse_float=Decimal
    )


def read_status(output_dir: str) -> dict:
    """Read a status document and inline its queue pages, each of which must be valid JSON."""
    index = json.loads(Path(output_dir, "index.json").read_text())
    pages = [
        json.loads(Path(output_dir, p).read_text(), parse_float=Decimal)
        for p in index["queue"]
    ]
    return {**index, "queue": sum(pages, [])}
