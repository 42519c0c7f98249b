"""What the batch jobs return, as DuckDB SQL over views named like the tables. The tests compare both."""

from ledger_sync.entities import EXPENSES, INVOICES, Entity
from ledger_sync.functions.duckdb_sql import (
    day,
    parse_json_lossless,
    join_tags,
    number,
    token,
    to_bigint,
)
from ledger_sync.operators.duckdb_sql import (
    INVOICE_PAYLOAD,
    KEYED_INVOICES,
    lines,
    field_json,
    merged,
    newest_tokens,
    staged,
    typed_rows,
)

_LOAD_TIME = "TIMESTAMP '2025-07-01'"


def _build_download_ctes(entity: Entity, token_log: str = "token_log") -> str:
    """Common table expressions for a download, up to its ``merged_pages`` and ``merged_documents``."""
    return f"""
    allowed AS (
        SELECT account, coalesce(pages_to_request, 3) AS last_page
        FROM api_accounts JOIN {newest_tokens(token_log)} USING (account) WHERE token IS NOT NULL),
    requested AS (
        SELECT account, resource, page, body AS response_json, {_LOAD_TIME} AS imported_at,
            coalesce(http_status BETWEEN 200 AND 299, false) AS ok
        FROM api_pages JOIN allowed USING (account)
        WHERE resource = '{entity.resource}' AND page BETWEEN 1 AND last_page),
    received AS MATERIALIZED (SELECT * FROM {typed_rows(entity, staged(entity, "requested"))} WHERE ok),
    stops AS (
        SELECT account, min(page) AS stop_page, arg_min(problem, page) AS problem
        FROM (SELECT account, page, 'http_error' AS problem FROM requested WHERE NOT ok
              UNION ALL SELECT account, page, 'refused' FROM received WHERE refused)
        GROUP BY account),
    merged_pages AS (
        SELECT account, page FROM requested LEFT JOIN stops USING (account)
        WHERE stop_page IS NULL OR page < stop_page),
    merged_documents AS (SELECT * FROM received JOIN merged_pages USING (account, page))"""


def _build_sync_sql(entity: Entity) -> str:
    ledger = merged(
        entity, f"{entity.name}_ledger", "merged_documents", "account, page, pos"
    )
    return f"WITH {_build_download_ctes(entity)} SELECT * FROM {ledger}"


def _build_run_report_sql(entity: Entity, token_log: str) -> str:
    key = ", ".join(entity.key)
    return f"""(WITH {_build_download_ctes(entity, token_log)},
    effects AS (
        SELECT account, {" OR ".join(f"{name} IS NULL" for name in entity.key)}
            OR (booked IS NULL AND row_number() OVER (PARTITION BY {key} ORDER BY account, page, pos) = 1) AS adds
        FROM merged_documents
        LEFT JOIN (SELECT DISTINCT {key}, true AS booked FROM {entity.name}_ledger) USING ({key}))
    SELECT a.account, '{entity.resource}' AS resource,
        CASE WHEN last_page IS NULL THEN 'no_token' ELSE coalesce(problem, 'complete') END AS outcome, stop_page,
        (SELECT count(*) FROM merged_pages p WHERE p.account = a.account) AS pages_merged,
        (SELECT count(*) FROM effects e WHERE e.account = a.account AND adds) AS inserted,
        (SELECT count(*) FROM effects e WHERE e.account = a.account AND NOT adds) AS updated
    FROM api_accounts a LEFT JOIN allowed USING (account) LEFT JOIN stops USING (account))"""


def _build_raw_documents_sql(entity: Entity) -> str:
    """The typed documents of the raw log, with whether their page is ``bad`` and their account's first bad page."""
    return f"""(SELECT *, bool_or(refused) OVER (PARTITION BY import_id) AS bad,
        min(import_id) FILTER (refused) OVER (PARTITION BY account) AS first_bad
        FROM {typed_rows(entity, staged(entity))})"""


def _build_page_states_sql(entity: Entity) -> str:
    key = ", ".join(entity.key)
    return f"""(WITH docs AS MATERIALIZED (SELECT import_id, pos, refused, {key} FROM {_build_raw_documents_sql(entity)}),
    marked AS (
        SELECT import_id, account, resource, import_id IN (SELECT import_id FROM docs WHERE refused) AS bad,
            coalesce(page < lag(page) OVER feed OR (page = lag(page) OVER feed
                AND abs(epoch_us(imported_at) - epoch_us(lag(imported_at) OVER feed)) > 600000000), true) AS starts
        FROM raw_imports WHERE resource = '{entity.resource}' WINDOW feed AS (PARTITION BY account ORDER BY import_id)),
    runs AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY account ORDER BY import_id) AS run FROM marked),
    states AS (
        SELECT import_id, account, resource, CASE WHEN bad THEN 'quarantined'
            WHEN bool_or(bad) OVER (PARTITION BY account, run ORDER BY import_id) THEN 'recovered'
            ELSE 'merged' END AS state
        FROM runs),
    good AS (
        SELECT *, {" OR ".join(f"{name} IS NULL" for name in entity.key)} AS keyless,
            NOT keyless AND state = 'recovered'
                AND coalesce(max(import_id) FILTER (state = 'merged') OVER (PARTITION BY {key}) > import_id, false)
                AS skipped,
            row_number() OVER (PARTITION BY {key} ORDER BY state, import_id, pos) AS turn
        FROM docs JOIN states USING (import_id) WHERE state <> 'quarantined'),
    effects AS (
        SELECT import_id, skipped, keyless OR (turn = 1 AND booked IS NULL) AS adds
        FROM good LEFT JOIN (SELECT DISTINCT {key}, true AS booked FROM {entity.name}_ledger) USING ({key}))
    SELECT import_id, account, resource, state, count(*) FILTER (adds) AS inserted,
        count(*) FILTER (NOT adds AND NOT skipped) AS updated, count(*) FILTER (skipped) AS superseded
    FROM states LEFT JOIN effects USING (import_id) GROUP BY ALL)"""


def _build_fingerprint_sql(body: str) -> str:
    return f"strlen({body}) AS body_bytes, sha256({body}) AS body_sha256"


_LATEST_DOWNLOADS = """(SELECT * FROM raw_imports WHERE resource IN ('invoices', 'expenses')
    QUALIFY import_id >= max(import_id) FILTER (page = 1) OVER (PARTITION BY account, resource))"""

TOKEN_LOG_APPEND = f"""
SELECT * FROM token_log
UNION ALL
SELECT (SELECT coalesce(max(token_id), 0) FROM token_log) + row_number() OVER (ORDER BY response_id),
    {token("body")}, NULL, date_trunc('second', received_at), coalesce(app_user, 'loader'), account
FROM token_responses
"""

SYNC_INVOICES = _build_sync_sql(INVOICES)

SYNC_EXPENSES = _build_sync_sql(EXPENSES)

SYNC_ALL = f"""
WITH extended_log AS ({TOKEN_LOG_APPEND})
SELECT * FROM {_build_run_report_sql(INVOICES, "extended_log")} UNION ALL SELECT * FROM {_build_run_report_sql(EXPENSES, "extended_log")}
"""

REFRESH_TOKENS = f"""
WITH asked AS (
    SELECT account, 'Basic ' || base64(encode(client_id || ':' || client_secret)) AS auth_header FROM api_credentials),
answered AS (
    SELECT account, auth_header, {token("body")} AS token,
        CASE WHEN auth_header IS NOT NULL AND reply_id IS NULL THEN 401 ELSE http_status END AS http_status
    FROM asked LEFT JOIN token_endpoint USING (auth_header)
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY reply_id DESC) = 1)
SELECT account, if(token IS NULL, 'null_token', 'ok') AS outcome, http_status,
    (SELECT coalesce(max(token_id), 0) FROM token_log) + row_number() OVER (ORDER BY account) AS token_id,
    sha256(token) AS token_sha256, {_LOAD_TIME} AS crtd_dt, 'loader' AS crtd_by
FROM answered WHERE http_status IS NOT NULL
UNION ALL BY NAME
SELECT account, if(auth_header IS NULL, 'no_credentials', 'no_reply') AS outcome FROM answered WHERE http_status IS NULL
"""

DOWNLOAD_PAGES = f"""
WITH asked AS (
    SELECT account, unnest(['invoices', 'expenses']) AS resource, token_id, token, pages_to_request
    FROM api_accounts LEFT JOIN {newest_tokens()} USING (account)),
requested AS (
    SELECT * FROM asked JOIN api_pages USING (account, resource)
    WHERE token IS NOT NULL AND page BETWEEN 1 AND coalesce(pages_to_request, 3)),
stops AS (
    SELECT account, resource, page AS stop_page, http_status FROM requested
    WHERE http_status IS NULL OR http_status NOT BETWEEN 200 AND 299
    QUALIFY row_number() OVER (PARTITION BY account, resource ORDER BY page) = 1),
landed AS (
    SELECT account, resource, body, (SELECT coalesce(max(import_id), 0) FROM raw_imports)
        + row_number() OVER (ORDER BY account, resource, page) AS import_id
    FROM requested LEFT JOIN stops USING (account, resource) WHERE stop_page IS NULL OR page < stop_page)
SELECT account, resource, token_id,
    CASE WHEN token IS NULL THEN 'no_token' WHEN stop_page IS NULL THEN 'complete' ELSE 'http_error' END AS outcome,
    stop_page, http_status, count(import_id) AS pages_landed, coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
    min(import_id) AS first_import_id, max(import_id) AS last_import_id
FROM asked LEFT JOIN stops USING (account, resource) LEFT JOIN landed USING (account, resource) GROUP BY ALL
"""

PAGED_SOURCE = f"""
SELECT account, resource, page, http_status, coalesce(http_status BETWEEN 200 AND 299, false) AS ok,
    {_build_fingerprint_sql("CASE WHEN http_status BETWEEN 200 AND 299 THEN body END")}
FROM api_pages JOIN api_accounts USING (account)
WHERE resource IN ('invoices', 'expenses') AND page BETWEEN 1 AND coalesce(pages_to_request, 3)
"""

LAND_RAW = f"""
SELECT import_id, imported_at, account, resource, page, {_build_fingerprint_sql("response_json")} FROM raw_imports
UNION ALL
SELECT (SELECT coalesce(max(import_id), 0) FROM raw_imports) + row_number() OVER (ORDER BY account, resource, page),
    {_LOAD_TIME}, account, resource, page, {_build_fingerprint_sql("body")}
FROM api_pages WHERE http_status BETWEEN 200 AND 299
"""

SELECT_IMPORT = f"""
SELECT import_id, imported_at, account, resource, page, {_build_fingerprint_sql("response_json")} FROM {_LATEST_DOWNLOADS}
"""

STAGE_RELOAD = f"""
SELECT {", ".join(EXPENSES.staging_schema)} FROM {staged(EXPENSES, _LATEST_DOWNLOADS, EXPENSES.fields)}
"""

MERGE_INVOICES = f"""
SELECT * FROM {merged(INVOICES, "invoice_ledger", f"{typed_rows(INVOICES)} WHERE NOT refused")}
"""

MERGE_EXPENSES = f"""
SELECT * FROM {merged(EXPENSES, "expense_ledger", f"{typed_rows(EXPENSES)} WHERE NOT refused")}
"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN bool_or(l.expense_id IS NOT NULL AND l.{name} IS DISTINCT FROM w.{name}) THEN '{name}' END"
    for name in sorted(EXPENSES.payload)
)

MERGE_PREVIEW = f"""
WITH winners AS (
    SELECT * FROM {typed_rows(EXPENSES)} WHERE NOT refused AND id_source IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_source ORDER BY import_id DESC, pos DESC) = 1),
compared AS (
    SELECT id_source, count(l.expense_id) AS ledger_rows,
        nullif(concat_ws(',', {_CHANGED_COLUMNS}), '') AS changed_columns,
        coalesce(bool_or(l.del_flg = 'Y'), false) AS soft_deleted,
        sum(coalesce(w.subtotal, 0) - coalesce(l.subtotal, 0)) AS subtotal_change
    FROM winners w LEFT JOIN expense_ledger l USING (id_source) GROUP BY id_source)
SELECT id_source,
    CASE WHEN ledger_rows = 0 THEN 'insert' WHEN changed_columns IS NULL THEN 'same' ELSE 'change' END AS action,
    ledger_rows, changed_columns, soft_deleted, subtotal_change
FROM compared
"""

MERGE_TOUCHED_MONTHS = f"""
WITH moves AS (
    SELECT CASE WHEN b.invoice_id IS NOT NULL THEN coalesce(strftime(b.issued_on, '%Y-%m'), 'none') END AS old_month,
        coalesce(strftime(a.issued_on, '%Y-%m'), 'none') AS new_month, a.subtotal,
        b.invoice_id IS NULL OR k.id_source IS NOT NULL AS touched
    FROM ({MERGE_INVOICES}) a LEFT JOIN invoice_ledger b ON a.invoice_id = b.invoice_id
    LEFT JOIN (SELECT DISTINCT id_source, your_name FROM {KEYED_INVOICES}) k
        ON k.id_source = a.id_source AND k.your_name = a.your_name),
sides AS (
    SELECT old_month AS issued_month, true AS was, * FROM moves WHERE old_month IS NOT NULL
    UNION ALL SELECT new_month, false, * FROM moves)
SELECT issued_month, count(*) FILTER (was) AS rows_before, count(*) FILTER (NOT was) AS rows_after,
    count(*) FILTER (was AND old_month <> new_month) AS moved_out,
    coalesce(sum(subtotal) FILTER (NOT was), 0) AS subtotal_after, bool_or(touched) AS rewritten
FROM sides GROUP BY issued_month
"""

REPLAY_INVOICES = f"""
SELECT * FROM {merged(INVOICES, "invoice_ledger", f"{_build_raw_documents_sql(INVOICES)} WHERE NOT bad")}
"""

REPLAY_EXPENSES = f"""
SELECT * FROM {merged(EXPENSES, "expense_ledger", f"{_build_raw_documents_sql(EXPENSES)} WHERE NOT bad")}
"""

RESUME_AFTER_STOP = f"""
WITH raw_documents AS MATERIALIZED {_build_raw_documents_sql(INVOICES)},
stopped AS MATERIALIZED
    {merged(INVOICES, "invoice_ledger", "raw_documents WHERE first_bad IS NULL OR import_id < first_bad")}
SELECT * FROM {merged(INVOICES, "stopped", "raw_documents WHERE import_id > first_bad AND NOT bad", actor="resumer")}
"""

RECOVER_PASSED_OVER_PAGES = f"SELECT * FROM {_build_page_states_sql(INVOICES)} UNION ALL SELECT * FROM {_build_page_states_sql(EXPENSES)}"

_BEFORE_MAY_FILTER = "import_id <= (SELECT max(import_id) FROM invoice_staging WHERE imported_at < TIMESTAMP '2025-05-01')"

LEDGER_RETENTION = f"""
SELECT 2 AS version, *
FROM {merged(INVOICES, "invoice_ledger", f"{typed_rows(INVOICES)} WHERE NOT refused AND {_BEFORE_MAY_FILTER}")}
UNION ALL SELECT 3, * FROM ({MERGE_INVOICES})
"""

REBUILD_AS_OF = f"""
WITH nothing AS (SELECT * FROM invoice_ledger WHERE false),
landed AS (SELECT * FROM {_build_raw_documents_sql(INVOICES)} WHERE NOT bad AND imported_at < TIMESTAMP '2025-06-25')
SELECT * FROM {merged(INVOICES, "nothing", "landed")}
"""

LEDGER_LAYOUT = """
SELECT * FROM (
    SELECT 'invoices' AS resource, invoice_id AS row_id, id_source, your_name, num, issued_on,
        client_name AS party_name, client_ic AS party_ic, subtotal, upd_dt
    FROM invoice_ledger
    UNION ALL
    SELECT 'expenses', expense_id, id_source, NULL, num, issued_on, supplier_name, supplier_ic, subtotal, upd_dt
    FROM expense_ledger)
WHERE issued_on BETWEEN DATE '2024-02-15' AND DATE '2024-11-14'
"""

REPAIR_REFUSED_ROWS = rf"""
WITH rewritten AS (
    SELECT DISTINCT import_id, pos, id, document_type, client_registration_no, tags,
        variable_symbol AS symbol, issued_on AS issued, subtotal AS amount,
        regexp_replace(variable_symbol, '^[A-Za-z]+', '') AS new_symbol,
        regexp_replace(split_part(issued_on, 'T', 1), '^(\d+)\.(\d+)\.(\d\d\d\d)$', '\3-\2-\1') AS new_issued,
        replace(replace(subtotal, ' ', ''), ',', '.') AS new_amount
    FROM invoice_staging SEMI JOIN (SELECT * FROM {typed_rows(INVOICES)} WHERE refused) USING (import_id, pos)),
read_again AS (
    SELECT *, coalesce({to_bigint("symbol")}, {to_bigint("new_symbol")}) AS variable_symbol,
        coalesce({day("issued")}, {day("new_issued")}) AS issued_on,
        coalesce({number("amount")}, {number("new_amount")}) AS subtotal
    FROM rewritten)
SELECT import_id, pos, variable_symbol, issued_on, subtotal,
    nullif(concat_ws(',',
        CASE WHEN length(client_registration_no) > 20 THEN 'client_registration_no' END,
        CASE WHEN length(document_type) > 80 THEN 'document_type' END,
        CASE WHEN id IS NOT NULL AND {to_bigint("id")} IS NULL THEN 'id' END,
        CASE WHEN issued IS NOT NULL AND issued_on IS NULL THEN 'issued_on' END,
        CASE WHEN amount IS NOT NULL AND subtotal IS NULL THEN 'subtotal' END,
        CASE WHEN length(tags) > 90 THEN 'tags' END,
        CASE WHEN symbol IS NOT NULL AND variable_symbol IS NULL THEN 'variable_symbol' END), '') AS still_failing,
    still_failing IS NULL AS repaired
FROM read_again
"""

BACKFILL_TAGS = f"""
WITH sources AS (
    SELECT id_source, your_name, import_id, {join_tags(field_json("tags"))} AS all_tags
    FROM {typed_rows(INVOICES, staged(INVOICES))} WHERE NOT refused
    QUALIFY row_number() OVER (PARTITION BY id_source, your_name ORDER BY import_id DESC, pos DESC) = 1),
assessed AS (
    SELECT *, CASE WHEN import_id IS NULL THEN 'not_seen' WHEN length(all_tags) > 90 THEN 'too_wide'
        WHEN all_tags IS NOT DISTINCT FROM tags THEN 'same' ELSE 'changed' END AS outcome
    FROM invoice_ledger LEFT JOIN sources USING (id_source, your_name))
SELECT invoice_id, tags, upd_dt, upd_by, outcome FROM assessed WHERE outcome <> 'changed'
UNION ALL
SELECT invoice_id, all_tags, {_LOAD_TIME}, 'backfill', outcome FROM assessed WHERE outcome = 'changed'
"""

_CURRENCY_FIELDS = (
    *EXPENSES.ledger_fields,
    "currency",
    "exchange_rate",
    "native_subtotal",
)

BACKFILL_CURRENCY = f"""
WITH sources AS (
    SELECT * FROM {typed_rows(EXPENSES, staged(EXPENSES, fields=_CURRENCY_FIELDS))}
    QUALIFY row_number() OVER (PARTITION BY id_source ORDER BY import_id DESC, pos DESC) = 1)
SELECT expense_id, l.id_source, l.subtotal, import_id AS source_import_id, currency,
    {number("d.exchange_rate")} AS exchange_rate, {number("d.native_subtotal")} AS native_subtotal,
    CASE WHEN import_id IS NOT NULL THEN d.subtotal IS NOT DISTINCT FROM l.subtotal END AS amount_agrees
FROM expense_ledger l LEFT JOIN sources d ON l.id_source = d.id_source
"""

_LINE_COLUMNS = "account, id_source, line_no, import_id, name, quantity, unit_price, vat_rate, amount"

INVOICE_LINES = f"SELECT {_LINE_COLUMNS} FROM {lines(INVOICES)}"

EXPENSE_LINES = f"SELECT {_LINE_COLUMNS} FROM {lines(EXPENSES)}"

INVOICE_HISTORY = f"""
WITH sightings AS (
    SELECT DISTINCT id_source, your_name, import_id, pos, imported_at, {INVOICE_PAYLOAD} FROM {KEYED_INVOICES}),
marked AS (
    SELECT *, lag(row({INVOICE_PAYLOAD})) OVER (PARTITION BY id_source, your_name ORDER BY import_id, pos)
        IS DISTINCT FROM row({INVOICE_PAYLOAD}) AS starts
    FROM sightings),
numbered AS (
    SELECT *, (count(*) FILTER (starts) OVER (PARTITION BY id_source, your_name ORDER BY import_id, pos))::INT
        AS version
    FROM marked),
versions AS (
    SELECT id_source, your_name, version, {INVOICE_PAYLOAD}, max(imported_at) FILTER (starts) AS valid_from,
        count(*) AS sightings
    FROM numbered GROUP BY ALL)
SELECT * EXCLUDE (sightings), lead(valid_from) OVER (PARTITION BY id_source, your_name ORDER BY version) AS valid_to,
    sightings
FROM versions
"""

LEDGER_DEDUPE = f"""
SELECT invoice_id, first(invoice_id) OVER (alike ORDER BY upd_dt DESC NULLS LAST, invoice_id) AS kept_id,
    count(*) OVER alike AS group_size, kept_id <> invoice_id AS removed
FROM invoice_ledger
WINDOW alike AS (PARTITION BY id_source, your_name,
    CASE WHEN id_source IS NULL OR your_name IS NULL THEN row({INVOICE_PAYLOAD}) END)
"""

RETIRE_VANISHED_EXPENSES = f"""
WITH answers AS (SELECT account, resource, page, http_status, body AS response_json FROM api_pages),
listed AS MATERIALIZED (SELECT account, id_source FROM {typed_rows(EXPENSES, staged(EXPENSES, "answers"))}),
whole AS (
    SELECT account FROM answers WHERE resource = 'expenses' GROUP BY account
    HAVING list_sort(list(DISTINCT page)) = generate_series(1, max(page)) AND bool_and(coalesce(
        http_status BETWEEN 200 AND 299 AND json_type({parse_json_lossless("response_json")}) = 'ARRAY', false))),
covered AS (
    SELECT account, min(id_source) AS lowest, max(id_source) AS highest FROM listed JOIN whole USING (account)
    GROUP BY account HAVING count(id_source) = count(*)),
gone AS (
    SELECT id_source FROM {typed_rows(EXPENSES, staged(EXPENSES))} LEFT JOIN covered USING (account)
    GROUP BY id_source HAVING bool_and(coalesce(id_source BETWEEN lowest AND highest, false))
    EXCEPT SELECT id_source FROM listed),
marked AS (
    SELECT *, coalesce(id_source IN (FROM gone), false) AND del_flg IS DISTINCT FROM 'Y' AS retired FROM expense_ledger)
SELECT expense_id, id_source, deletion_type, del_flg, deleted_dt, client_checked_flg, upd_dt, upd_by, crtd_dt, crtd_by,
    retired
FROM marked WHERE NOT retired
UNION ALL
SELECT expense_id, id_source, 'vanished', 'Y', {_LOAD_TIME}, client_checked_flg, {_LOAD_TIME}, 'cleanup', crtd_dt,
    coalesce(crtd_by, 'cleanup'), retired
FROM marked WHERE retired
"""

RAW_LOG_COMPACTION = """
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY account, resource, page ORDER BY import_id)
        - row_number() OVER (PARTITION BY account, resource, page, response_json ORDER BY import_id) AS island
    FROM raw_imports)
SELECT min(import_id) AS import_id, account, resource, page, max(import_id) AS last_import_id, count(*) AS copies,
    max(imported_at) AS last_seen_at, coalesce(strlen(response_json), 0) * (count(*) - 1) AS bytes_saved
FROM islands GROUP BY account, resource, page, response_json, island
"""
