from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ledger_sync import EXPENSES, INVOICES, Tables
from ledger_sync.models import queries
from ledger_sync.models.cash_forecast import forecast_receipts
from ledger_sync.models.expense_tags import suggest_tags
from ledger_sync.models.late_payment import predict_late_payment
from ledger_sync.models.payments import get_dated_invoices
from ledger_sync.models.unusual_expenses import rank_unusual_expenses
from tests.support import make_df, staged, values

CUTOFF = date(2025, 2, 1)
TAG_CUTOFF = date(2025, 3, 1)


@pytest.fixture(scope="module")
def tables(spark, data_root) -> Tables:
    return Tables(spark, str(data_root / "sf0.01"))


def mask_fields_from_cutoff(df, *fields: str, cutoff: date = CUTOFF):
    """Set the given fields to null in staged rows issued on or after the cutoff."""
    is_holdout = F.col("issued_on").try_cast("date") >= cutoff
    return df.withColumns(
        {name: F.when(is_holdout, None).otherwise(F.col(name)) for name in fields}
    )


def rank_expenses(spark, expenses, ledger=()):
    staging = make_df(spark, EXPENSES.staging_schema, expenses)
    return rank_unusual_expenses(
        staging, make_df(spark, EXPENSES.ledger_schema, ledger)
    )


def test_late_payment_model_meets_auc_threshold_without_label_leakage(tables):
    invoices = tables.staging(INVOICES)
    rows = values(predict_late_payment(invoices, CUTOFF))
    late, on_time = (
        [p for _, _, outcome, p in rows if outcome is label] for label in (True, False)
    )
    auc = sum((a > b) + (a == b) / 2 for a in late for b in on_time) / (
        len(late) * len(on_time)
    )
    assert auc >= 0.7
    assert all(0 <= row[3] <= 1 for row in rows)

    leakage_columns = [
        "paid_on",
        "status",
        "remaining_amount",
        "remaining_native_amount",
        "updated_at",
    ]
    masked = mask_fields_from_cutoff(invoices, *leakage_columns)
    assert [
        row[3] for row in values(predict_late_payment(masked, CUTOFF))
    ] == pytest.approx([row[3] for row in rows])


def test_late_probability_reflects_client_history_and_ignores_invalid_rows(spark):
    def make_invoice(id_source, client, **dates):
        fields = {"issued_on": "2024-06-01", "due_on": "2024-06-15", **dates}
        return staged(id_source, id=id_source, client_registration_no=client, **fields)

    train_rows = [
        make_invoice(i, f"{kind}{i % 5}", paid_on=paid_on)
        for i, (kind, paid_on) in enumerate(
            [("slow", "2024-07-20"), ("quick", "2024-06-15")] * 30
        )
    ]
    test_dates = {"issued_on": "2025-02-01", "due_on": "2025-02-15"}
    test_rows = [
        make_invoice(i, client, **test_dates)
        for i, client in enumerate(["quick1", "unknown", "slow1", None], 100)
    ]
    invalid_rows = [
        make_invoice(200, "slow1", issued_on="2025-03-01", due_on="on receipt"),
        make_invoice(201, "slow1", paid_on="-"),
    ]
    df = make_df(
        spark, INVOICES.staging_schema, train_rows + test_rows * 2 + invalid_rows
    )

    p_quick, p_unknown, p_slow, p_null = (
        p for _, p in values(predict_late_payment(df, CUTOFF), "id_source", "p_late")
    )
    assert p_quick < 0.2 and p_slow > 0.8
    assert p_unknown == p_null == pytest.approx(0.5, abs=0.05)


def test_rarest_of_many_payment_methods_affects_late_probability(spark):
    def make_invoice(id_source, method, **dates):
        fields = {"issued_on": "2024-06-01", "due_on": "2024-06-15", **dates}
        return staged(
            id_source,
            id=id_source,
            subject_id=id_source,
            payment_method=method,
            **fields,
        )

    common_rows = [
        make_invoice(i, f"method {i % 20}", paid_on="2024-06-15") for i in range(400)
    ]
    rare_rows = [
        make_invoice(i, "barter", paid_on="2024-07-20") for i in range(400, 415)
    ]
    test_dates = {"issued_on": "2025-02-01", "due_on": "2025-02-15"}
    test_rows = [
        make_invoice(500, "barter", **test_dates),
        make_invoice(501, "unheard-of", **test_dates),
    ]
    df = make_df(spark, INVOICES.staging_schema, common_rows + rare_rows + test_rows)
    p_barter, p_unknown = (
        p for _, p in values(predict_late_payment(df, CUTOFF), "id_source", "p_late")
    )
    assert p_barter > 0.5 and p_unknown < 0.1


def test_late_probability_defaults_to_half_without_training_data(spark):
    df = make_df(
        spark,
        INVOICES.staging_schema,
        [staged(1, id=1, issued_on="2025-03-01", due_on="2025-03-15")],
    )
    assert values(predict_late_payment(df, CUTOFF)) == [("acme", 1, None, 0.5)]


def test_tag_model_meets_holdout_accuracy_threshold_without_label_leakage(tables):
    expenses = tables.staging(EXPENSES)
    rows = values(queries.expense_tag_model(tables.spark, tables.folder))
    correct = [
        tag == suggestion for _, _, tag, suggestion, _ in rows if tag is not None
    ]
    assert sum(correct) >= 0.6 * len(correct) > 30
    assert all(0 <= row[4] <= 1 for row in rows)

    masked = values(
        suggest_tags(
            mask_fields_from_cutoff(expenses, "tags", cutoff=TAG_CUTOFF).repartition(5),
            TAG_CUTOFF,
        )
    )
    assert [row[3:] for row in masked] == [row[3:] for row in rows]


def test_expense_without_known_features_gets_most_common_tag(spark):
    examples = [("Rent", "office lease"), ("Rent", "garage lease"), ("fuel", "diesel")]
    rows = [
        staged(
            i, id=i, subject_id=i, issued_on="2024-01-01", tags=tag, description=text
        )
        for i, (tag, text) in enumerate(
            [*examples, (None, "DIESEL, 40 l"), (None, None)]
        )
    ]
    suggestions = suggest_tags(make_df(spark, EXPENSES.staging_schema, rows), CUTOFF)
    assert values(suggestions, "id_source", "suggested_tag") == [
        (3, "fuel"),
        (4, "Rent"),
    ]
    assert (
        values(suggest_tags(make_df(spark, EXPENSES.staging_schema, rows[3:]), CUTOFF))
        == []
    )


def test_token_shared_by_all_tags_does_not_affect_suggestion(spark):
    train_rows = [
        staged(
            i,
            id=i,
            subject_id=i,
            issued_on="2024-01-01",
            tags=f"project {i}",
            description="invoice",
        )
        for i in range(300)
    ]
    test_rows = [
        staged(1000, id=1000, subject_id="new", description="invoice"),
        staged(1001, id=1001, subject_id="new"),
    ]
    suggestions = suggest_tags(
        make_df(spark, EXPENSES.staging_schema, train_rows + test_rows), CUTOFF
    )
    with_token, without_token = values(suggestions, "suggested_tag", "confidence")
    assert with_token == without_token


def test_supplier_with_many_tags_gets_tag_from_its_own_history(spark):
    examples = [("varied", f"project {i}", None) for i in range(150)] + [
        ("landlord", "rent", None)
    ] * 400
    examples[77] = ("varied", "project 77", "bridge")
    rows = [
        staged(
            i,
            id=i,
            supplier_registration_no=supplier,
            issued_on="2024-01-01",
            tags=tag,
            description=text,
        )
        for i, (supplier, tag, text) in enumerate(
            [*examples, ("varied", None, None), ("varied", None, "Bridge")]
        )
    ]
    suggestions = suggest_tags(make_df(spark, EXPENSES.staging_schema, rows), CUTOFF)
    (_, supplier_tag), (_, token_tag) = values(
        suggestions, "id_source", "suggested_tag"
    )
    assert supplier_tag.startswith("project") and token_tag == "project 77"


def test_injected_anomalies_rank_first_with_expected_reasons(spark):
    def make_expense(id_source, **overrides):
        defaults = {
            "supplier_registration_no": "11",
            "iban": "usual",
            "subtotal": 1000 + id_source,
            "native_subtotal": 1000 + id_source,
            "issued_on": "2025-03-03",
            "received_on": "2025-03-05",
            "due_on": "2025-03-17",
        }
        return staged(id_source, id=id_source, **defaults | overrides)

    anomalies = {
        "amount": make_expense(101, subtotal=900_000, native_subtotal=900_000),
        "bank_account": make_expense(102, iban="unheard-of"),
        "supplier": make_expense(103, supplier_registration_no="22"),
        "timing": make_expense(104, received_on="2025-12-24"),
    }
    rows = [
        *map(make_expense, range(40)),
        *anomalies.values(),
        staged(200, 0, "tiny", id=200),
    ]
    ranked = values(
        rank_expenses(spark, rows), "account", "rank", "reason", "id_source"
    )
    assert {reason: str(id_source) for _, _, reason, id_source in ranked[:4]} == {
        reason: row["id"] for reason, row in anomalies.items()
    }
    assert [row[:2] for row in ranked] == [
        *(("acme", rank) for rank in range(1, 45)),
        ("tiny", 1),
    ]


def test_large_amount_matching_supplier_history_is_not_anomalous(spark):
    amounts = {
        **{i: ("shop", 100) for i in range(20)},
        20: ("landlord", 50_000),
        21: ("stranger", 50_000),
    }
    rows = [
        staged(
            i,
            id=i,
            supplier_registration_no=supplier,
            subtotal=amount,
            native_subtotal=amount,
        )
        for i, (supplier, amount) in amounts.items()
    ]
    rent = {"supplier_ic": "landlord", "subtotal": 50_000}
    ledger = [{"expense_id": i, "id_source": i, **rent} for i in range(100, 110)]
    scores = dict(
        values(rank_expenses(spark, rows, ledger), "id_source", "amount_score")
    )
    assert scores[20] < 0.1 and scores[21] > 5


def test_forecast_distributes_open_invoice_by_historical_payment_delays(spark):
    def make_invoice(id_source, **overrides):
        defaults = {
            "issued_on": "2025-01-06",
            "due_on": "2025-01-13",
            "native_total": 100,
            "subject_id": id_source,
        }
        return staged(id_source, id=id_source, **defaults | overrides)

    start = date(2025, 6, 2)
    paid = [
        make_invoice(i, paid_on=day)
        for i, day in enumerate(["2025-01-13", "2025-01-19", "2025-01-27"])
    ]
    unpaid = {
        "issued_on": "2025-05-26",
        "due_on": start,
        "status": "open",
        "remaining_native_amount": 80,
    }
    excluded = [
        unpaid | {"status": "cancelled"},
        unpaid | {"due_on": "soon"},
        unpaid | {"remaining_native_amount": "n/a"},
    ]
    rows = [
        *paid,
        *[make_invoice(10, **unpaid)] * 2,
        *(make_invoice(i, **fields) for i, fields in enumerate(excluded, 20)),
    ]

    forecast = forecast_receipts(
        make_df(spark, INVOICES.staging_schema, rows), start, weeks=4
    )
    # With a pseudocount of one unpaid invoice, the payment rate is 2/4 in the due week and 1/2 two weeks later.
    assert [
        row[1:]
        for row in values(
            forecast, "week_start", "open_invoices", "falling_due", "expected_receipts"
        )
    ] == [
        (1, 80, 40),
        (1, 0, 0),
        (1, 0, 20),
        (1, 0, 0),
    ]


def test_forecast_uses_per_client_payment_delays_including_long_delays(spark):
    start = date(2025, 6, 2)
    due = date(2023, 1, 2)
    rows = []
    for client, (weeks_late, weeks_overdue) in enumerate([(3, 0), (10, 0), (60, 55)]):
        defaults = {
            "account": f"client {client}",
            "client_registration_no": client,
            "native_total": 1000,
        }
        paid = {
            "issued_on": due,
            "due_on": due,
            "paid_on": due + timedelta(weeks=weeks_late),
        }
        unpaid_due = start - timedelta(weeks=weeks_overdue)
        unpaid = {
            "issued_on": unpaid_due - timedelta(1),
            "due_on": unpaid_due,
            "status": "open",
            "remaining_native_amount": 1000,
        }
        rows += [
            staged(100 * client + i, id=i, **defaults, **fields)
            for i, fields in enumerate([paid] * 40 + [unpaid])
        ]

    forecast = forecast_receipts(make_df(spark, INVOICES.staging_schema, rows), start)
    peaks = forecast.filter("expected_receipts > 700")
    assert [
        (day - start).days // 7 for _, day in values(peaks, "account", "week_start")
    ] == [3, 10, 5]


def test_forecast_outperforms_due_date_baseline_in_backtest(spark, data_root):
    invoices = Tables(spark, str(data_root / "sf0.1")).staging(INVOICES)
    start = date(2024, 12, 2)
    actuals = defaultdict(float)
    paid_later = get_dated_invoices(invoices).filter(
        (F.col("issued_on") < start) & (F.col("paid_on") >= start)
    )
    for paid_on, amount in values(
        paid_later.filter("native_total > 0"), "paid_on", "native_total"
    ):
        actuals[start + timedelta(weeks=(paid_on - start).days // 7)] += float(amount)

    weeks = values(
        forecast_receipts(invoices, start)
        .groupBy("week_start")
        .sum("expected_receipts", "falling_due")
    )
    assert [row[0] for row in weeks] == [
        start + timedelta(weeks=offset) for offset in range(13)
    ]
    forecast_error = sum(abs(predicted - actuals[week]) for week, predicted, _ in weeks)
    due_date_error = sum(abs(float(due) - actuals[week]) for week, _, due in weeks)
    assert forecast_error < due_date_error
    assert sum(row[1] for row in weeks) == pytest.approx(
        sum(actuals[row[0]] for row in weeks), rel=0.15
    )
