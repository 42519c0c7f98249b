"""Where the streaming jobs end up, as DuckDB SQL over views named like the tables. The tests compare both."""

from ledger_sync.entities import INVOICES
from ledger_sync.functions.duckdb_sql import parse_json_lossless, token
from ledger_sync.operators.duckdb_sql import typed_rows
from ledger_sync.plans.duckdb_sql import REPLAY_EXPENSES, REPLAY_INVOICES
from ledger_sync.quality.duckdb_sql import PAGE_AUDIT
from ledger_sync.reports.duckdb_sql import OUTSTANDING_INVOICES

SYNC_INCREMENTAL = REPLAY_INVOICES

SYNC_INCREMENTAL_EXPENSES = REPLAY_EXPENSES

STREAM_ROUTE_PAGES = f"""
WITH assessed AS (
    SELECT import_id, r.resource, documents,
        CASE WHEN shape IN ('missing', 'malformed', 'single') THEN 'not_array' WHEN refused > 0 THEN 'refused' END
            AS reason
    FROM raw_imports r LEFT JOIN ({PAGE_AUDIT}) USING (import_id))
SELECT import_id,
    CASE WHEN reason IS NOT NULL THEN 'quarantine' WHEN resource = 'invoices' THEN 'invoice_staging'
        WHEN resource = 'expenses' THEN 'expense_staging' ELSE 'ignored' END AS destination,
    reason, CASE WHEN reason IS NULL THEN coalesce(documents, 0) ELSE 0 END AS staged_rows
FROM assessed
"""

STREAM_FEED_HEALTH = f"""
WITH sized AS (
    SELECT *, CASE WHEN json_type(parsed) = 'ARRAY' THEN json_array_length(parsed) END AS elements
    FROM (SELECT *, {parse_json_lossless("response_json")} AS parsed FROM raw_imports))
SELECT resource, date_trunc('hour', imported_at) AS hour_start, count(*) AS pages,
    count(*) FILTER (elements = 0) AS empty_pages, count(*) - count(elements) AS broken_pages,
    coalesce(sum(elements), 0)::BIGINT AS documents, coalesce(sum(strlen(response_json)), 0)::BIGINT AS body_bytes
FROM sized GROUP BY ALL
"""

STREAM_LATEST_TOKEN = f"""
WITH replies AS (
    SELECT account, response_id AS reply, {token("body")} AS found,
        row_number() OVER (PARTITION BY account ORDER BY date_trunc('second', received_at) DESC, response_id DESC)
            AS age
    FROM token_responses)
SELECT account, first(reply ORDER BY age) AS response_id, first(found ORDER BY age) AS token, count(*) AS responses,
    count(*) - count(found) AS failures,
    coalesce(min(age) FILTER (found IS NOT NULL) - 1, count(*)) AS failures_in_a_row
FROM replies GROUP BY account
"""

STREAM_STATUS_CHANGES = f"""
WITH changes AS (
    SELECT account, id_source, import_id, pos, imported_at, status,
        lag(status) OVER (PARTITION BY account, id_source ORDER BY import_id, pos) AS old_status
    FROM {typed_rows(INVOICES)} WHERE id_source IS NOT NULL AND status IS NOT NULL
    QUALIFY status IS DISTINCT FROM old_status)
SELECT account, id_source,
    (row_number() OVER (PARTITION BY account, id_source ORDER BY import_id, pos))::INT AS event_no,
    old_status, status AS new_status, import_id, imported_at
FROM changes
"""

STREAM_OPEN_RECEIVABLES = f"""
SELECT account, currency, count(*) AS invoices, sum(amount) AS remaining,
    coalesce(sum(amount) FILTER (status = 'overdue'), 0) AS overdue_remaining
FROM {OUTSTANDING_INVOICES} GROUP BY ALL
"""
