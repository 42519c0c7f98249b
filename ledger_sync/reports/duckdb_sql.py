"""What the reports return, as DuckDB SQL over views named like the tables. The tests compare both."""

from ledger_sync.entities import EXPENSES, INVOICES
from ledger_sync.functions.duckdb_sql import day, to_timestamp, number
from ledger_sync.operators.duckdb_sql import current, lines

_BOOKED_REVENUE = """(
    SELECT * FROM (
        SELECT * FROM invoice_ledger WHERE id_source IS NOT NULL AND your_name IS NOT NULL
        QUALIFY invoice_id = max(invoice_id) OVER (PARTITION BY id_source, your_name))
    WHERE document_type IS DISTINCT FROM 'proforma')"""

OUTSTANDING_INVOICES = f"""(
    SELECT account, status, coalesce(upper(c.currency), 'unknown') AS currency, {day("c.due_on")} AS due_on,
        {number("remaining_amount")} AS amount
    FROM {current(INVOICES)} c WHERE status IN ('open', 'sent', 'overdue') AND amount <> 0)"""

MONTHLY_REVENUE = f"""
WITH months AS (
    SELECT your_name, date_trunc('month', issued_on)::DATE AS month, count(*) AS invoices,
        coalesce(sum(subtotal), 0) AS revenue
    FROM {_BOOKED_REVENUE} WHERE issued_on IS NOT NULL GROUP BY ALL)
SELECT m.*, sum(m.revenue) OVER (PARTITION BY m.your_name, year(m.month) ORDER BY m.month) AS year_to_date,
    earlier.revenue AS revenue_year_before
FROM months m LEFT JOIN months earlier ON earlier.your_name = m.your_name AND earlier.month = m.month - INTERVAL 1 YEAR
"""

TOP_CLIENTS = f"""
WITH clients AS (
    SELECT your_name, client_ic, first(client_name ORDER BY invoice_id DESC) AS client_name, count(*) AS invoices,
        coalesce(sum(subtotal), 0) AS revenue
    FROM {_BOOKED_REVENUE} GROUP BY ALL)
SELECT your_name, (row_number() OVER (PARTITION BY your_name ORDER BY revenue DESC, client_ic))::INT AS rank,
    client_ic, client_name, invoices, revenue, CASE WHEN total > 0 THEN revenue::DOUBLE / total::DOUBLE END AS share
FROM (SELECT *, sum(revenue) OVER (PARTITION BY your_name) AS total FROM clients)
WHERE client_ic IS NOT NULL QUALIFY rank <= 5
"""

MONTHLY_RESULT = f"""
WITH booked AS (
    SELECT account, issued_on, true AS sale, native_subtotal, native_total FROM {current(INVOICES)}
    WHERE document_type IS DISTINCT FROM 'proforma' AND status IS DISTINCT FROM 'cancelled'
    UNION ALL SELECT account, issued_on, false, native_subtotal, native_total FROM {current(EXPENSES)})
SELECT account, date_trunc('month', issued_on)::DATE AS month,
    count(*) FILTER (sale) AS invoices, count(*) FILTER (NOT sale) AS expenses,
    coalesce(sum(net) FILTER (sale), 0) AS income, coalesce(sum(net) FILTER (NOT sale), 0) AS costs,
    sum(CASE WHEN sale THEN net ELSE -net END) AS result,
    coalesce(sum(gross - net) FILTER (sale), 0) AS tax_charged,
    coalesce(sum(gross - net) FILTER (NOT sale), 0) AS tax_paid
FROM (SELECT *, {number("native_subtotal")} AS net, {number("native_total")} AS gross FROM booked)
WHERE issued_on IS NOT NULL AND net IS NOT NULL GROUP BY ALL
"""

EXPENSE_ROLLUP = """
WITH entries AS (
    SELECT *, year(issued_on)::INT AS year FROM expense_ledger WHERE id_source IS NOT NULL
    QUALIFY expense_id = max(expense_id) OVER (PARTITION BY id_source))
SELECT (3 - grouping(year) - grouping(tags) - grouping(supplier_ic))::INT AS level, year, tags, supplier_ic,
    count(*) AS expenses, coalesce(sum(subtotal), 0) AS amount,
    count(*) FILTER (client_checked_flg IS DISTINCT FROM 'Y') AS unchecked
FROM entries WHERE del_flg IS DISTINCT FROM 'Y' AND issued_on IS NOT NULL
GROUP BY ROLLUP (year, tags, supplier_ic) HAVING count(*) > 0
"""

_TAXABLE_SUPPLY_FIELDS = ("taxable_fulfillment_due", "currency", "status")
_LINE_COLUMNS = f"resource, account, issued_on, {', '.join(_TAXABLE_SUPPLY_FIELDS)}, vat_rate, amount"

TURNOVER_BY_VAT_RATE = f"""
WITH traded AS (
    SELECT {_LINE_COLUMNS} FROM {lines(INVOICES, _TAXABLE_SUPPLY_FIELDS)}
    WHERE document_type IS DISTINCT FROM 'proforma' AND status IS DISTINCT FROM 'cancelled'
    UNION ALL SELECT {_LINE_COLUMNS} FROM {lines(EXPENSES, _TAXABLE_SUPPLY_FIELDS)})
SELECT account, date_trunc('month', coalesce({day("taxable_fulfillment_due")}, issued_on))::DATE AS month,
    coalesce(upper(currency), 'unknown') AS currency, vat_rate, count(*) AS lines,
    coalesce(sum(amount) FILTER (resource = 'invoices'), 0) AS sales,
    coalesce(sum(amount) FILTER (resource = 'expenses'), 0) AS purchases
FROM traded GROUP BY ALL
"""

_AGING_BUCKET = """CASE WHEN due_on >= DATE '2025-06-01' THEN 'not_due' WHEN due_on >= DATE '2025-06-01' - 30 THEN '1_30'
    WHEN due_on >= DATE '2025-06-01' - 60 THEN '31_60' WHEN due_on >= DATE '2025-06-01' - 90 THEN '61_90'
    WHEN due_on IS NOT NULL THEN 'over_90' ELSE 'unknown' END"""

RECEIVABLES_AGING = f"""
SELECT account, currency, {_AGING_BUCKET} AS band, count(*) AS invoices, sum(amount) AS remaining, min(due_on) AS oldest_due_on
FROM {OUTSTANDING_INVOICES} GROUP BY ALL
"""

PAYABLES_AGING = f"""
WITH unpaid AS (
    SELECT account, coalesce(upper(c.currency), 'unknown') AS currency, {day("c.due_on")} AS due_on,
        {number("total")} AS amount
    FROM {current(EXPENSES)} c WHERE status IN ('open', 'sent', 'overdue') AND amount <> 0)
SELECT account, currency, {_AGING_BUCKET} AS band, count(*) AS expenses, sum(amount) AS remaining, min(due_on) AS oldest_due_on
FROM unpaid GROUP BY ALL
"""

RECEIVABLES_ROLLFORWARD = f"""
WITH dated AS (
    SELECT account, issued_on, {number("native_total")} AS amount, {day("paid_on")} AS paid,
        {to_timestamp("cancelled_at")}::DATE AS cancelled, {to_timestamp("uncollectible_at")}::DATE AS written_off
    FROM {current(INVOICES)} WHERE issued_on < DATE '2025-06-01' AND document_type IS DISTINCT FROM 'proforma'),
invoices AS (
    SELECT account, amount, date_trunc('month', issued_on)::DATE AS issued, least(paid, cancelled, written_off) AS day,
        if(day IS NULL, 'infinity', date_trunc('month', greatest(day, issued_on))::DATE) AS ended,
        CASE day WHEN paid THEN 'paid' WHEN cancelled THEN 'cancelled' ELSE 'written_off' END AS cause
    FROM dated WHERE amount IS NOT NULL),
months AS (
    SELECT account, unnest(generate_series(min(issued), DATE '2025-05-01', INTERVAL 1 MONTH))::DATE AS month
    FROM invoices GROUP BY account)
SELECT account, month, coalesce(sum(amount) FILTER (issued < month AND ended >= month), 0) AS opening,
    coalesce(sum(amount) FILTER (issued = month), 0) AS invoiced,
    coalesce(sum(amount) FILTER (ended = month AND cause = 'paid'), 0) AS paid,
    coalesce(sum(amount) FILTER (ended = month AND cause = 'cancelled'), 0) AS cancelled,
    coalesce(sum(amount) FILTER (ended = month AND cause = 'written_off'), 0) AS written_off,
    coalesce(sum(amount) FILTER (issued <= month AND ended > month), 0) AS closing,
    count(*) FILTER (issued <= month AND ended > month) AS open_invoices
FROM months JOIN invoices USING (account) GROUP BY account, month
"""

PAYMENT_BEHAVIOUR = f"""
SELECT client_registration_no, count(*) AS invoices, count(DISTINCT account) AS accounts,
    count(*) FILTER (delay > 0) AS late_invoices, avg(delay) AS mean_delay,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
    list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_delay
FROM (SELECT *, ({day("paid_on")} - {day("due_on")})::INT AS delay FROM {current(INVOICES)})
WHERE client_registration_no IS NOT NULL AND delay IS NOT NULL GROUP BY client_registration_no
"""
