"""Explicit schemas for the tables shared by invoices and expenses.

A schema maps column names to Spark SQL types, in column order. Schemas are never inferred from files.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

AMOUNT_TYPE = "decimal(38,10)"

ACCOUNTS: Schema = {
    "account": "string",
    "pages_to_request": "int",
    "user_agent": "string",
}

CREDENTIALS: Schema = {
    "account": "string",
    "client_id": "string",
    "client_secret": "string",
    "user_agent": "string",
}

PAGE_RESPONSES: Schema = {
    "url": "string",
    "account": "string",
    "resource": "string",
    "page": "int",
    "http_status": "int",
    "body": "string",
}

RAW_LOG: Schema = {
    "import_id": "bigint",
    "response_json": "string",
    "imported_at": "timestamp_ntz",
    "account": "string",
    "resource": "string",
    "page": "int",
}

TOKEN_RESPONSES: Schema = {
    "response_id": "bigint",
    "account": "string",
    "body": "string",
    "received_at": "timestamp_ntz",
    "app_user": "string",
}

TOKEN_REPLIES: Schema = {
    "reply_id": "bigint",
    "auth_header": "string",
    "http_status": "int",
    "body": "string",
}

TOKEN_REQUESTS: Schema = {
    "account": "string",
    "outcome": "string",
    "http_status": "int",
    "token_id": "bigint",
}

TOKEN_LOG: Schema = {
    "token_id": "bigint",
    "token": "string",
    "used_flg": "string",
    "crtd_dt": "timestamp_ntz",
    "crtd_by": "string",
    "account": "string",
}

# Lineage columns of a staged document. These come first in both staging tables.
LINEAGE: Schema = {
    "import_id": "bigint",
    "pos": "int",
    "imported_at": "timestamp_ntz",
    "account": "string",
}

# Documents are applied in this order, regardless of their own timestamps.
ARRIVAL_ORDER = ("import_id", "pos")

AUDIT: Schema = {
    "upd_dt": "timestamp_ntz",
    "upd_by": "string",
    "crtd_dt": "timestamp_ntz",
    "crtd_by": "string",
}

LOAD_PROGRESS: Schema = {
    "account": "string",
    "last_import_id": "bigint",
    "stop_import_id": "bigint",
}

# Pages below their account's load watermark that have been neither merged nor quarantined.
SKIPPED_PAGES: Schema = {"import_id": "bigint", "account": "string"}

PAGE_STATES: Schema = {
    "import_id": "bigint",
    "account": "string",
    "resource": "string",
    "state": "string",
    "inserted": "bigint",
    "updated": "bigint",
    "superseded": "bigint",
}

QUARANTINED_PAGES: Schema = {**RAW_LOG, "failed_fields": "string"}

RUN_REPORT: Schema = {
    "account": "string",
    "resource": "string",
    "outcome": "string",
    "stop_page": "int",
    "pages_merged": "bigint",
    "inserted": "bigint",
    "updated": "bigint",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for ``DataFrameReader.schema``."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
