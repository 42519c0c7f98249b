"""What the matching jobs return, by brute force in DuckDB SQL. The tests compare both."""

from ledger_sync.entities import EXPENSES, INVOICES
from ledger_sync.functions.duckdb_sql import number, to_bigint
from ledger_sync.operators.duckdb_sql import current

DUPLICATE_EXPENSES = f"""
WITH bills AS (
    SELECT account, id_source, supplier_registration_no AS supplier, {number("c.total")} AS total,
        lower(trim(currency, ' ')) AS money, lower(trim(original_number, ' ')) AS bill_number
    FROM {current(EXPENSES)} c)
SELECT account, id_source, min(id_source) OVER bill AS original_id, count(*) OVER bill AS entries, total
FROM bills WHERE supplier IS NOT NULL AND total IS NOT NULL AND money IS NOT NULL AND bill_number IS NOT NULL
WINDOW bill AS (PARTITION BY account, supplier, total, money, bill_number)
QUALIFY id_source > original_id
"""

MATCH_INVOICES_TO_EXPENSES = f"""
SELECT e.account AS expense_account, e.id_source AS expense_id_source,
    i.account AS invoice_account, i.id_source AS invoice_id_source,
    count(*) OVER expense AS candidates, abs(e.issued_on - i.issued_on)::INT AS days_apart,
    CASE WHEN e.currency = i.currency THEN {number("e.total")} - {number("i.total")} END AS total_difference
FROM {current(EXPENSES)} e JOIN {current(INVOICES)} i
    ON i.your_registration_no = e.supplier_registration_no AND i.variable_symbol = e.variable_symbol
    AND i.account <> e.account AND abs(e.issued_on - i.issued_on) <= 30
WINDOW expense AS (PARTITION BY e.account, e.id_source)
QUALIFY row_number() OVER (expense ORDER BY days_apart, i.id_source, i.account) = 1
"""

DOCUMENT_FAMILIES = f"""
WITH RECURSIVE invoices AS MATERIALIZED (
    SELECT account, id_source, [{to_bigint("related_id")}, {to_bigint("correction_id")}] AS targets
    FROM {current(INVOICES)}),
links AS (
    SELECT l.* FROM (SELECT account, id_source, unnest(targets) AS target FROM invoices) l
    JOIN invoices i ON i.account = l.account AND i.id_source = l.target),
both_ways AS (SELECT * FROM links UNION SELECT account, target, id_source FROM links),
reached AS (
    SELECT account, id_source, id_source AS relative FROM invoices
    UNION
    SELECT r.account, r.id_source, l.target
    FROM reached r JOIN both_ways l ON l.account = r.account AND l.id_source = r.relative)
SELECT account, id_source, min(relative) AS family_id, count(*) AS family_size FROM reached GROUP BY ALL
"""

CORRECTION_CHAINS = f"""
WITH RECURSIVE invoices AS MATERIALIZED (
    SELECT account, id_source, {to_bigint("correction_id")} AS corrects, coalesce(subtotal, 0) AS amount
    FROM {current(INVOICES)}),
walks AS (
    SELECT account, id_source, [id_source] AS visited, corrects, amount FROM invoices WHERE corrects IS NOT NULL
    UNION ALL
    SELECT w.account, w.id_source, list_append(visited, i.id_source), i.corrects, w.amount + i.amount
    FROM walks w JOIN invoices i ON i.account = w.account AND i.id_source = w.corrects
    WHERE NOT list_contains(visited, i.id_source)),
ends AS (
    SELECT *, corrects IS NULL OR NOT list_contains(visited, corrects) AS rooted FROM walks
    QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY account, id_source))
SELECT account, id_source, CASE WHEN rooted THEN visited[-1] END AS root_id,
    CASE WHEN rooted THEN (len(visited) - 1)::INT END AS depth, corrects IS NULL AS complete,
    CASE WHEN rooted THEN amount END AS net_subtotal
FROM ends
"""

SUPPLIER_RESOLUTION = """
WITH RECURSIVE entries AS (
    SELECT {'account': account, 'subject_id': subject_id} AS card, supplier_registration_no, supplier_vat_no, iban
    FROM expense_staging WHERE subject_id IS NOT NULL),
claims AS (
    SELECT DISTINCT * FROM entries UNPIVOT (value FOR field IN (supplier_registration_no, supplier_vat_no, iban))),
links AS MATERIALIZED (SELECT DISTINCT a.card, b.card AS other FROM claims a JOIN claims b USING (field, value)),
reached AS (
    SELECT card, card AS member FROM entries
    UNION
    SELECT r.card, l.other FROM reached r JOIN links l ON l.card = r.member)
SELECT card.account AS account, card.subject_id AS subject_id, min(member).account AS group_account,
    min(member).subject_id AS group_subject_id, count(*) AS cards, count(DISTINCT member.account) AS accounts
FROM reached GROUP BY card
"""

SIMILAR_CLIENT_NAMES = r"""
WITH spellings AS (
    SELECT DISTINCT your_name, client_name, regexp_replace(lower(client_name), '[^\p{L}\p{Nd}]', '', 'g') AS letters
    FROM invoice_ledger),
grams AS (
    SELECT *, list_distinct([substr(letters, place, 3) FOR place IN range(1, length(letters) - 1)]) AS grams
    FROM spellings WHERE length(letters) >= 3)
SELECT your_name, a.client_name AS name_a, b.client_name AS name_b,
    len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity
FROM grams a JOIN grams b USING (your_name)
WHERE a.client_name < b.client_name AND similarity >= 0.7::DOUBLE
"""
