"""Helpers for building and comparing small test tables. All names, numbers and tokens are synthetic."""

import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledger_sync import EXPENSES, INVOICES, schemas

JUNE = datetime(2025, 6, 1)

TABLES = {
    "api_accounts": schemas.ACCOUNTS,
    "api_pages": schemas.PAGE_RESPONSES,
    "raw_imports": schemas.RAW_LOG,
    "invoice_staging": INVOICES.staging_schema,
    "expense_staging": EXPENSES.staging_schema,
    "invoice_ledger": INVOICES.ledger_schema,
    "expense_ledger": EXPENSES.ledger_schema,
    "token_responses": schemas.TOKEN_RESPONSES,
    "token_log": schemas.TOKEN_LOG,
    "api_credentials": schemas.CREDENTIALS,
    "token_endpoint": schemas.TOKEN_REPLIES,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.AMOUNT_TYPE: pa.decimal128(38, 10),
}

Rows = Iterable[Mapping | Sequence]


def make_arrow_table(schema: schemas.Schema, rows: Rows) -> pa.Table:
    """Build an Arrow table from dicts or from tuples in column order. Missing fields are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(spark: SparkSession, schema: schemas.Schema, rows: Rows = ()) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schemas.to_ddl(schema))


def write_tables(tables_dir: Path, **tables: Rows) -> str:
    """Write every table in ``TABLES`` as Parquet and return the directory path. Omitted tables are written empty."""
    tables_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            tables_dir / f"{name}.parquet",
        )
    return str(tables_dir)


def page(
    import_id: int,
    body,
    account: str = "acme",
    resource: str = "invoices",
    number: int = 1,
) -> dict:
    """Build a raw log row imported ``import_id`` minutes after ``JUNE``. List and dict bodies are JSON-encoded."""
    return {
        "import_id": import_id,
        "response_json": json.dumps(body) if isinstance(body, (list, dict)) else body,
        "imported_at": JUNE + timedelta(minutes=import_id),
        "account": account,
        "resource": resource,
        "page": number,
    }


def raw_log(spark: SparkSession, *pages: dict) -> DataFrame:
    return make_df(spark, schemas.RAW_LOG, pages)


def staged(import_id: int, pos: int = 0, account: str = "acme", **fields) -> dict:
    """Build a staging row, converting non-null field values to strings."""
    string_fields = {
        name: None if value is None else str(value) for name, value in fields.items()
    }
    imported_at = JUNE + timedelta(minutes=import_id)
    return {
        "import_id": import_id,
        "pos": pos,
        "imported_at": imported_at,
        "account": account,
        **string_fields,
    }


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples, or as scalars if one column is requested, sorted by those columns with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison, rounding floats to nine decimal places."""
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def run_sql(tables_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the Parquet tables in ``tables_dir`` and return the column names and rows."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'"
        )
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
