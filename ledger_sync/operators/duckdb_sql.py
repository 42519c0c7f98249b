"""What the single steps return, as DuckDB SQL over views named like the tables. The tests compare both.

The functions give subqueries that the SQL of the other packages builds on.
"""

from collections.abc import Sequence

from ledger_sync.entities import EXPENSES, INVOICES, Entity
from ledger_sync.functions.duckdb_sql import (
    day,
    elements,
    parse_json_lossless,
    field_text,
    join_tags,
    json_kind,
    number,
    unwrap_singleton_array,
    token,
    to_bigint,
)

INVOICE_PAYLOAD = "num, document_type, variable_symbol, issued_on, client_name, client_ic, subtotal, tags"
EXPENSE_PAYLOAD = (
    "num, variable_symbol, issued_on, supplier_name, supplier_ic, subtotal, tags"
)


def documents(pages: str = "raw_imports") -> str:
    """Each page's columns with the ``pos`` and ``doc`` of its documents."""
    return f"""(SELECT * EXCLUDE (docs), (generate_subscripts(docs, 1) - 1)::INT AS pos, unnest(docs) AS doc
        FROM (SELECT * EXCLUDE (parsed), {elements("parsed")} AS docs
            FROM (SELECT * EXCLUDE (response_json), {parse_json_lossless("response_json")} AS parsed FROM {pages})))"""


def field_json(field: str) -> str:
    """The JSON value that a staged field reads from ``doc``."""
    return f"json_extract(doc, '$.{'number' if field == 'num' else field}')"


def staged(
    entity: Entity, pages: str = "raw_imports", fields: Sequence[str] | None = None
) -> str:
    """The documents of the entity's pages with their field texts, by default those that the ledger needs."""
    texts = {
        field: field_text(
            unwrap_singleton_array(field_json(field))
            if field == "tags"
            else field_json(field)
        )
        for field in fields or entity.ledger_fields
    }
    rows = f"""(SELECT *, {", ".join(f'{text} AS "{field}"' for field, text in texts.items())}
        FROM {documents(pages)} WHERE resource = '{entity.resource}')"""
    if entity is EXPENSES:
        return rows
    return f"(SELECT * REPLACE (rtrim(rtrim({number('id')}::VARCHAR, '0'), '.') AS id) FROM {rows})"


def typed_rows(entity: Entity, rows: str | None = None) -> str:
    """Staged rows with their ledger values in place of the texts, and ``refused``."""
    party = "client" if entity is INVOICES else "supplier"
    return f"""(SELECT * REPLACE (
            {to_bigint("s.variable_symbol")} AS variable_symbol,
            {day("s.issued_on")} AS issued_on,
            {number("s.subtotal")} AS subtotal),
        {to_bigint("s.id")} AS id_source,
        {party}_registration_no AS {party}_ic,
        coalesce((s.id IS NOT NULL AND {to_bigint("s.id")} IS NULL)
            OR (s.variable_symbol IS NOT NULL AND {to_bigint("s.variable_symbol")} IS NULL)
            OR (s.issued_on IS NOT NULL AND {day("s.issued_on")} IS NULL)
            OR (s.subtotal IS NOT NULL AND {number("s.subtotal")} IS NULL)
            OR length({party}_registration_no) > 20 OR length(tags) > 90
            {"OR length(document_type) > 80" if entity is INVOICES else ""}, false) AS refused
        FROM {rows or f"{entity.name}_staging"} s)"""


def current(entity: Entity) -> str:
    """The last arriving typed row of each account and id in staging."""
    return f"""(SELECT * FROM {typed_rows(entity)} WHERE id_source IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY account, id_source ORDER BY import_id DESC, pos DESC) = 1)"""


def lines(entity: Entity, fields: Sequence[str] = ()) -> str:
    """The typed lines of each raw document's last version, beside its ledger values and the texts of ``fields``."""
    name, quantity, unit_price, vat_rate = (
        field_text(f"json_extract(line, '$.{key}')")
        for key in ("name", "quantity", "unit_price", "vat_rate")
    )
    return f"""(WITH versions AS (
            SELECT * EXCLUDE (doc), json_extract(doc, '$.lines[*]') AS items
            FROM {typed_rows(entity, staged(entity, fields=(*entity.ledger_fields, *fields)))} WHERE id_source IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY account, id_source ORDER BY import_id DESC, pos DESC) = 1),
        texts AS (
            SELECT *, {name} AS name, {quantity} AS quantity_text, {unit_price} AS price_text, {vat_rate} AS rate_text
            FROM (SELECT *, generate_subscripts(items, 1)::INT AS line_no, unnest(items) AS line FROM versions))
        SELECT *, {number("quantity_text")} AS quantity, {number("price_text")} AS unit_price,
            {number("rate_text")} AS vat_rate, round(quantity * unit_price, 2)::DECIMAL(38, 2) AS amount
        FROM texts)"""


def newest_tokens(log: str = "token_log") -> str:
    return f"""(SELECT * FROM {log}
        QUALIFY row_number() OVER (PARTITION BY account ORDER BY crtd_dt DESC NULLS FIRST, token_id DESC) = 1)"""


def merged(
    entity: Entity,
    ledger: str,
    rows: str,
    order: str = "import_id, pos",
    actor: str = "loader",
) -> str:
    """A ledger after typed rows that take effect in ``order``, each with its ``imported_at`` as the clock."""
    row_id = entity.surrogate
    key = ", ".join(entity.key)
    keyless = " OR ".join(f"{name} IS NULL" for name in entity.key)
    same_key = " AND ".join(f"l.{name} = w.{name}" for name in entity.key)
    payload = ", ".join(f"w.{name} AS {name}" for name in entity.payload)
    return f"""(WITH arrivals AS MATERIALIZED (
            SELECT {key}, {", ".join(entity.payload)}, date_trunc('second', imported_at) AS clock,
                row_number() OVER (ORDER BY {order}) AS turn
            FROM {rows}),
        winners AS (
            SELECT *, min(turn) OVER same AS first_turn, arg_min(clock, turn) OVER same AS first_clock
            FROM arrivals WINDOW same AS (PARTITION BY {key}, CASE WHEN {keyless} THEN turn END)
            QUALIFY turn = max(turn) OVER same)
        SELECT l.* FROM {ledger} l ANTI JOIN winners w ON {same_key}
        UNION ALL BY NAME
        SELECT l.* REPLACE ({payload}, w.clock AS upd_dt,
            coalesce(l.crtd_by, '{actor}') AS upd_by, coalesce(l.crtd_by, '{actor}') AS crtd_by)
        FROM {ledger} l JOIN winners w ON {same_key}
        UNION ALL BY NAME
        SELECT (SELECT coalesce(max({row_id}), 0) FROM {ledger}) + row_number() OVER (ORDER BY first_turn) AS {row_id},
            {key}, {payload}, clock AS upd_dt, '{actor}' AS upd_by, first_clock AS crtd_dt, '{actor}' AS crtd_by
        FROM winners w ANTI JOIN {ledger} l ON {same_key})"""


def union_staging_tables(columns: str) -> str:
    return f"""(SELECT 'invoices' AS resource, {columns} FROM invoice_staging s
        UNION ALL SELECT 'expenses', {columns} FROM expense_staging s)"""


KEYED_INVOICES = f"""(SELECT * FROM {typed_rows(INVOICES)}
    WHERE NOT refused AND id_source IS NOT NULL AND your_name IS NOT NULL)"""

LATEST_TOKEN = f"""
SELECT account, token_id, token, crtd_dt,
    CASE WHEN token_id IS NULL THEN 'no_token' WHEN token IS NULL THEN 'null_token' ELSE 'ok' END AS outcome
FROM api_accounts LEFT JOIN {newest_tokens()} USING (account)
"""

EXTRACT_TOKEN = (
    f"SELECT response_id, account, {token('body')} AS token FROM token_responses"
)

# The JSON text of a document has no single spelling, so this states everything about it but the text.
DOCUMENT_KINDS = f"""
SELECT import_id, pos, account, resource, {json_kind("doc")} AS kind,
    CASE WHEN json_type(doc) = 'OBJECT' THEN len(json_keys(doc))::INT END AS n_keys
FROM {documents()}
"""

JSON_SCALAR = f"""
SELECT import_id, pos, resource, {json_kind(field_json("subtotal"))} AS json_type, {field_text(field_json("subtotal"))} AS text
FROM {documents()}
"""

SINGLE_TAG = f"""
SELECT import_id, pos, resource, {field_text(unwrap_singleton_array(field_json("tags")))} AS tag,
    {join_tags(field_json("tags"))} AS all_tags
FROM {documents()} WHERE resource IN ('invoices', 'expenses')
"""

FLATTEN_INVOICES = f"""
SELECT {", ".join(INVOICES.staging_schema)} FROM {staged(INVOICES, fields=INVOICES.fields)}
"""

FLATTEN_EXPENSES = f"""
SELECT {", ".join(EXPENSES.staging_schema)} FROM {staged(EXPENSES, fields=EXPENSES.fields)}
"""

TO_NUMBER = f"""
SELECT resource, import_id, pos, {to_bigint("s.id")} AS id, {to_bigint("s.variable_symbol")} AS variable_symbol,
    {number("s.subtotal")} AS subtotal, {number("s.total")} AS total, {number("s.exchange_rate")} AS exchange_rate
FROM {union_staging_tables("import_id, pos, id, variable_symbol, subtotal, total, exchange_rate")} s
"""

TO_DATE = f"""
SELECT resource, import_id, pos, {day("s.issued_on")} AS issued_on,
    {day("s.taxable_fulfillment_due")} AS taxable_fulfillment_due, {day("s.due_on")} AS due_on,
    {day("s.paid_on")} AS paid_on
FROM {union_staging_tables("import_id, pos, issued_on, taxable_fulfillment_due, due_on, paid_on")} s
"""

TYPE_INVOICES = f"SELECT import_id, pos, id_source, your_name, {INVOICE_PAYLOAD}, refused FROM {typed_rows(INVOICES)}"

TYPE_EXPENSES = f"SELECT import_id, pos, id_source, {EXPENSE_PAYLOAD}, refused FROM {typed_rows(EXPENSES)}"

LAST_WRITE_WINS = f"""
SELECT id_source, your_name, {INVOICE_PAYLOAD},
    first(import_id) OVER arrival AS first_import_id, first(pos) OVER arrival AS first_pos,
    import_id AS last_import_id, pos AS last_pos, count(*) OVER (PARTITION BY id_source, your_name) AS arrivals
FROM {KEYED_INVOICES}
WINDOW arrival AS (PARTITION BY id_source, your_name ORDER BY import_id, pos)
QUALIFY row_number() OVER arrival = arrivals
"""

ASSIGN_IDS = """
SELECT import_id, pos, account,
    (SELECT coalesce(max(invoice_id), 0) FROM invoice_ledger) + row_number() OVER (ORDER BY import_id, pos)
        AS invoice_id
FROM invoice_staging
"""

STAMP_INSERT = """
SELECT import_id, pos, date_trunc('second', imported_at) AS upd_dt, 'loader' AS upd_by,
    date_trunc('second', imported_at) AS crtd_dt, 'loader' AS crtd_by
FROM invoice_staging
"""

STAMP_UPDATE = f"""
SELECT expense_id,
    coalesce(id_source IN (SELECT id_source FROM {typed_rows(EXPENSES)} WHERE NOT refused), false) AS touched,
    upd_dt, upd_by, crtd_dt, crtd_by
FROM {merged(EXPENSES, "expense_ledger", f"{typed_rows(EXPENSES)} WHERE NOT refused")}
WHERE expense_id IN (SELECT expense_id FROM expense_ledger)
"""
