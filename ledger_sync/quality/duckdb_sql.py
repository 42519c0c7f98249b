"""What the checks return, as DuckDB SQL over views named like the tables. The tests compare both."""

from ledger_sync.entities import EXPENSES, INVOICES, Entity
from ledger_sync.functions.duckdb_sql import (
    day,
    parse_json_lossless,
    field_text,
    to_timestamp,
    json_kind,
    number,
    unwrap_singleton_array,
    to_bigint,
)
from ledger_sync.operators.duckdb_sql import (
    INVOICE_PAYLOAD,
    KEYED_INVOICES,
    current,
    documents,
    union_staging_tables,
    lines,
    field_json,
    staged,
    typed_rows,
)

_API_PAGES = "(SELECT * RENAME (body AS response_json) FROM api_pages)"

_JSON_MEMBERS = f"""(
    SELECT import_id, imported_at, account, resource, json_key, json_extract(doc, '$."' || json_key || '"') AS item,
        CASE json_key WHEN 'number' THEN 'num' WHEN 'num' THEN NULL ELSE json_key END AS field,
        coalesce(list_contains(
            CASE resource WHEN 'invoices' THEN {list(INVOICES.fields)} ELSE {list(EXPENSES.fields)} END, field),
            false) AS staged
    FROM (SELECT *, unnest(json_keys(doc)) AS json_key FROM {documents()} WHERE resource IN ('invoices', 'expenses')))
"""


def _build_staged_values_sql(entity: Entity) -> str:
    return f"""(SELECT '{entity.resource}' AS resource, * FROM {entity.name}_staging
        UNPIVOT INCLUDE NULLS (value FOR field IN ({", ".join(entity.fields)})))"""


_STAGED_VALUES = f"({_build_staged_values_sql(INVOICES)} UNION ALL {_build_staged_values_sql(EXPENSES)})"


def _build_integrity_check_sql(entity: Entity, deletion_mismatch: str = "false") -> str:
    keyless = " OR ".join(f"{name} IS NULL" for name in entity.key)
    return f"""SELECT '{entity.resource}' AS resource, {entity.surrogate} AS row_id, unnest([
        CASE WHEN {keyless} THEN 'null_key' WHEN sharing_key > 1 THEN 'repeated_key' END,
        CASE WHEN {" AND ".join(f"{name} IS NULL" for name in entity.payload)} THEN 'blank' END,
        CASE WHEN upd_dt IS NULL OR upd_by IS NULL OR crtd_dt IS NULL OR crtd_by IS NULL THEN 'unstamped' END,
        CASE WHEN upd_dt < crtd_dt THEN 'stamps_reversed' END,
        CASE WHEN upd_by <> crtd_by THEN 'other_updater' END,
        CASE WHEN {deletion_mismatch} THEN 'deletion_mismatch' END]) AS problem
    FROM (SELECT *, count(*) OVER (PARTITION BY {", ".join(entity.key)}) AS sharing_key FROM {entity.name}_ledger)"""


PAGE_AUDIT = f"""
WITH verdicts AS (
    SELECT import_id, refused, id_source IS NULL OR your_name IS NULL AS keyless
    FROM {typed_rows(INVOICES, staged(INVOICES))}
    UNION ALL SELECT import_id, refused, id_source IS NULL FROM {typed_rows(EXPENSES, staged(EXPENSES))}),
shapes AS (
    SELECT import_id, account, resource, {field_text("json_extract(parsed, '$.error')")} AS error,
        CASE WHEN coalesce(response_json, '') = '' THEN 'missing' WHEN parsed IS NULL THEN 'malformed'
            WHEN json_type(parsed) <> 'ARRAY' THEN 'single' WHEN json_array_length(parsed) = 0 THEN 'empty'
            ELSE 'array' END AS shape
    FROM (SELECT *, {parse_json_lossless("response_json")} AS parsed FROM raw_imports)
    WHERE resource IN ('invoices', 'expenses'))
SELECT import_id, account, resource, shape, count(v.refused) AS documents, count(*) FILTER (v.refused) AS refused,
    count(*) FILTER (v.keyless) AS keyless, error
FROM shapes LEFT JOIN verdicts v USING (import_id) GROUP BY ALL
"""

DOWNLOAD_RUNS = f"""
WITH marked AS (
    SELECT import_id, imported_at, account, resource, page, coalesce(n, 0) AS n,
        coalesce(page < lag(page) OVER feed OR (page = lag(page) OVER feed
            AND abs(epoch_us(imported_at) - epoch_us(lag(imported_at) OVER feed)) > 600000000), true) AS starts
    FROM raw_imports LEFT JOIN (SELECT import_id, count(*) AS n FROM {documents()} GROUP BY ALL) USING (import_id)
    WINDOW feed AS (PARTITION BY account, resource ORDER BY import_id)),
runs AS (
    SELECT *, max(import_id) FILTER (starts) OVER (PARTITION BY account, resource ORDER BY import_id)
        AS first_import_id
    FROM marked)
SELECT first_import_id, account, resource, min(imported_at) AS started_at, max(imported_at) AS ended_at,
    count(*) AS responses, max(page) AS last_page, max(page) - count(DISTINCT page) AS missing_pages,
    sum(n)::BIGINT AS documents, arg_max(n, import_id) >= 40 AS cut_off
FROM runs GROUP BY ALL
"""

SCHEMA_DRIFT = f"""
SELECT resource, json_key, {json_kind("item")} AS json_type, count(*) AS documents,
    count(DISTINCT account) AS accounts, min(imported_at) AS first_seen, max(imported_at) AS last_seen, staged
FROM {_JSON_MEMBERS} GROUP BY ALL
"""

LOST_VALUES = f"""
WITH unwrapped AS (
    SELECT *, CASE WHEN field = 'tags' THEN {unwrap_singleton_array("item")} ELSE item END AS given FROM {_JSON_MEMBERS} WHERE staged),
assessed AS (
    SELECT *, CASE
        WHEN field = 'tags' AND json_type(item) = 'ARRAY' AND json_array_length(item) = 0 THEN NULL
        WHEN field = 'tags' AND json_array_length(item) > 1 THEN 'many_tags'
        WHEN json_type(given) IN ('ARRAY', 'OBJECT') THEN 'not_scalar'
        WHEN length(given ->> '$') > 500 THEN 'too_long'
        WHEN resource = 'invoices' AND field = 'id' AND text IS NOT NULL AND {number("text")} IS NULL THEN 'bad_id'
        END AS reason
    FROM (SELECT *, {field_text("given")} AS text FROM unwrapped))
SELECT account, resource, field, reason, count(*) AS lost, min(import_id) AS first_import_id,
    max(import_id) AS last_import_id
FROM assessed WHERE reason IS NOT NULL GROUP BY ALL
"""

TOKEN_AT_IMPORT = """
SELECT import_id, r.account, token_id, (epoch_us(imported_at) - epoch_us(crtd_dt)) // 1000000 AS age_seconds,
    token IS NOT NULL AS usable
FROM raw_imports r LEFT JOIN token_log t ON t.account = r.account AND crtd_dt <= imported_at
QUALIFY row_number() OVER (PARTITION BY import_id ORDER BY crtd_dt DESC, token_id DESC) = 1
"""

VALIDATE_ROWS = f"""
WITH assessed AS (
    SELECT DISTINCT resource, import_id, pos, field, account, value, CASE
        WHEN field IN ('id', 'variable_symbol') AND {to_bigint("value")} IS NULL THEN 'not_whole'
        WHEN field = 'subtotal' AND {number("value")} IS NULL THEN 'not_number'
        WHEN field = 'issued_on' AND {day("value")} IS NULL THEN 'not_date'
        WHEN field IN ('client_registration_no', 'supplier_registration_no') AND length(value) > 20
            OR field = 'tags' AND length(value) > 90
            OR field = 'document_type' AND resource = 'invoices' AND length(value) > 80 THEN 'too_wide'
        END AS reason
    FROM {_STAGED_VALUES} WHERE value IS NOT NULL)
SELECT *, min(import_id) OVER (PARTITION BY account, resource) AS stop_import_id FROM assessed WHERE reason IS NOT NULL
"""

STALE_OVERWRITES = f"""
WITH versions AS (
    SELECT id_source, your_name, import_id, status, subtotal, {to_timestamp("updated_at")} AS moment,
        row_number() OVER (PARTITION BY id_source, your_name ORDER BY import_id DESC, pos DESC) AS lateness,
        row_number() OVER (PARTITION BY id_source, your_name ORDER BY moment DESC NULLS LAST, import_id DESC, pos DESC)
            AS freshness
    FROM {KEYED_INVOICES})
SELECT id_source, your_name, w.import_id AS winner_import_id, w.moment AS winner_updated_at, w.status AS winner_status,
    w.subtotal AS winner_subtotal, f.import_id AS freshest_import_id, f.moment AS freshest_updated_at,
    f.status AS freshest_status, f.subtotal AS freshest_subtotal
FROM versions w JOIN versions f USING (id_source, your_name)
WHERE w.lateness = 1 AND f.freshness = 1 AND w.moment < f.moment
"""

# The profile with the true number of distinct values in place of its estimate.
EXACT_STAGING_PROFILE = f"""
SELECT resource, field, count(value) AS filled, count(*) - count(value) AS missing,
    count({number("value")}) AS numbers, count({day("value")}) AS dates, max(length(value))::INT AS max_length,
    count(DISTINCT value) AS distinct_values
FROM {_STAGED_VALUES} GROUP BY ALL
"""

# The true counts behind the weekly estimates.
EXACT_DISTINCT_DOCUMENTS = f"""
SELECT resource, coalesce(week, 'all') AS period, count(*) AS staged_rows, count(DISTINCT (account, id)) AS documents,
    count(DISTINCT account) AS accounts
FROM {union_staging_tables("account, id, strftime(date_trunc('week', imported_at), '%Y-%m-%d') AS week")}
WHERE id IS NOT NULL GROUP BY resource, ROLLUP (week)
"""

LEDGER_INTEGRITY = f"""
SELECT * FROM (
    {_build_integrity_check_sql(INVOICES)}
    UNION ALL {_build_integrity_check_sql(EXPENSES, "coalesce(del_flg = 'Y', false) <> (deleted_dt IS NOT NULL)")})
WHERE problem IS NOT NULL
"""

ISSUER_RENAMES = """
WITH bookings AS (
    SELECT * FROM invoice_ledger WHERE id_source IS NOT NULL AND your_name IS NOT NULL
    QUALIFY invoice_id = min(invoice_id) OVER (PARTITION BY id_source, your_name)),
steps AS (
    SELECT your_name AS old_name, subtotal, lead(your_name) OVER later AS new_name, lead(crtd_dt) OVER later AS seen
    FROM bookings WINDOW later AS (PARTITION BY id_source ORDER BY invoice_id))
SELECT old_name, new_name, count(*) AS invoices, coalesce(sum(subtotal), 0) AS doubled_subtotal, min(seen) AS first_seen
FROM steps WHERE new_name IS NOT NULL GROUP BY ALL
"""

INVOICE_NUMBER_GAPS = """
WITH numbers AS (
    SELECT DISTINCT your_name, regexp_replace(num, '[0-9]+$', '') AS series, try_cast(digits AS BIGINT) AS counter
    FROM (SELECT *, regexp_extract(num, '[0-9]+$') AS digits FROM invoice_ledger)
    WHERE your_name IS NOT NULL AND length(digits) BETWEEN 1 AND 18)
SELECT your_name, series, counter + 1 AS gap_from,
    lead(counter) OVER (PARTITION BY your_name, series ORDER BY counter) - 1 AS gap_to, gap_to - counter AS missing
FROM numbers QUALIFY missing > 0
"""

VANISHED_DOCUMENTS = f"""
WITH sound AS (
    SELECT account, resource FROM api_pages WHERE resource IN ('invoices', 'expenses') GROUP BY ALL
    HAVING bool_and(coalesce(http_status BETWEEN 200 AND 299 AND json_type({parse_json_lossless("body")}) = 'ARRAY', false))),
listed AS (
    SELECT account, resource, {to_bigint("id")} AS id_source
    FROM (SELECT *, {field_text(field_json("id"))} AS id FROM {documents(_API_PAGES)})),
ranges AS (SELECT account, resource, min(id_source) AS lowest, max(id_source) AS highest FROM listed GROUP BY ALL),
seen AS (
    SELECT *, {to_bigint("id")} AS id_source
    FROM (SELECT *, {field_text(field_json("id"))} AS id, {field_text(field_json("num"))} AS num FROM {documents()})
    QUALIFY row_number() OVER (PARTITION BY account, resource, id_source ORDER BY import_id DESC, pos DESC) = 1)
SELECT account, resource, id_source, import_id AS last_import_id, imported_at AS last_seen_at, num
FROM seen JOIN sound USING (account, resource) JOIN ranges USING (account, resource)
ANTI JOIN listed USING (account, resource, id_source)
WHERE id_source BETWEEN lowest AND highest
"""

RECONCILE_LEDGER = f"""
WITH listed AS (
    SELECT id_source, your_name, subtotal, row({INVOICE_PAYLOAD}) AS payload, true AS here
    FROM {typed_rows(INVOICES, staged(INVOICES, _API_PAGES))} WHERE http_status BETWEEN 200 AND 299
    QUALIFY row_number() OVER (PARTITION BY id_source, your_name ORDER BY account DESC, page DESC, pos DESC) = 1),
booked AS (
    SELECT id_source, your_name, subtotal, row({INVOICE_PAYLOAD}) AS payload, true AS here FROM invoice_ledger
    QUALIFY invoice_id = max(invoice_id) OVER (PARTITION BY id_source, your_name))
SELECT your_name, count(*) FILTER (b.here IS NULL) AS source_only, count(*) FILTER (l.here IS NULL) AS ledger_only,
    count(*) FILTER (l.here AND b.here AND l.payload IS NOT DISTINCT FROM b.payload) AS agreeing,
    count(*) FILTER (l.here AND b.here AND l.payload IS DISTINCT FROM b.payload) AS differing,
    coalesce(sum(coalesce(l.subtotal, 0) - coalesce(b.subtotal, 0)) FILTER (l.here AND b.here), 0) AS subtotal_gap
FROM listed l FULL JOIN booked b USING (id_source, your_name)
WHERE id_source IS NOT NULL AND your_name IS NOT NULL GROUP BY ALL
"""

DOWNLOAD_COVERAGE = f"""
SELECT account, resource, coalesce(pages_to_request, 3) AS pages_requested, max(page) AS pages_needed,
    sum(size)::BIGINT AS documents, coalesce(sum(size) FILTER (page > coalesce(pages_to_request, 3)), 0)::BIGINT
        AS documents_missed
FROM (SELECT *, json_array_length({parse_json_lossless("body")}) AS size FROM api_pages) JOIN api_accounts USING (account)
WHERE resource IN ('invoices', 'expenses') AND http_status BETWEEN 200 AND 299 AND size > 0
GROUP BY account, resource, pages_to_request
"""

_LINE_AMOUNTS = "resource, account, id_source, import_id, subtotal, amount"

LINE_TOTAL_MISMATCHES = f"""
SELECT resource, account, id_source, import_id, subtotal, count(*) AS lines,
    count(*) - count(amount) AS unreadable_lines, coalesce(sum(amount), 0) AS lines_total,
    subtotal - lines_total AS difference
FROM (SELECT {_LINE_AMOUNTS} FROM {lines(INVOICES)} UNION ALL SELECT {_LINE_AMOUNTS} FROM {lines(EXPENSES)})
GROUP BY resource, account, id_source, import_id, subtotal HAVING 100 * abs(difference) > count(*)
"""

REUSED_INVOICE_NUMBERS = """
WITH entries AS (
    SELECT * FROM invoice_ledger WHERE id_source IS NOT NULL AND your_name IS NOT NULL
    QUALIFY invoice_id = max(invoice_id) OVER (PARTITION BY id_source, your_name))
SELECT invoice_id, your_name, num, id_source, issued_on, min(id_source) OVER alike AS first_id_source,
    count(*) OVER alike AS uses
FROM entries WHERE num IS NOT NULL WINDOW alike AS (PARTITION BY your_name, num) QUALIFY id_source > first_id_source
"""

SUPPLIER_BANK_CHANGES = f"""
SELECT account, id_source, supplier_registration_no, status, iban, lag(iban) OVER entered AS previous_iban,
    lag(id_source) OVER entered AS previous_id_source
FROM {current(EXPENSES)} WHERE supplier_registration_no IS NOT NULL AND iban IS NOT NULL
WINDOW entered AS (PARTITION BY account, supplier_registration_no ORDER BY id_source) QUALIFY iban <> previous_iban
"""
