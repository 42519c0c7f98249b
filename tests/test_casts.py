from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledger_sync.functions import casts, money
from ledger_sync.schemas import AMOUNT_TYPE
from tests.support import make_df

EXACT_CONTEXT = Context(prec=100, rounding=ROUND_HALF_UP)

NUMBERS = {
    "-0.5": Decimal("-0.5"),
    "+5.": 5,
    ".5": Decimal("0.5"),
    "  1e3 ": 1000,
    "007": 7,
    "1.00000000005": Decimal("1.0000000001"),
    "-1.00000000005": Decimal("-1.0000000001"),
    "9" * 28: int("9" * 28),
    "0e422251": 0,
    "1e-2147483648": 0,
    **dict.fromkeys(["1e28", "1e99999999999", "1,5", "1 250", "NaN", "Infinity"]),
    **dict.fromkeys(["-", ".", "", "1\n", "\t1", "١٢", "1d"]),
    None: None,
}
WHOLE_NUMBERS = {
    "007": 7,
    "7.0": 7,
    "-1.2e1": -12,
    "7.00000000004": 7,
    "9223372036854775807": 2**63 - 1,
    "-9223372036854775808": -(2**63),
    **dict.fromkeys(["9223372036854775808", "1.5", "AB1", "7\n", None]),
}
NORMALIZED_NUMBERS = {
    "007": "7",
    "1e3": "1000",
    "100": "100",
    "0": "0",
    "-0.0": "0",
    "12.50": "12.5",
    "1e-8": "0.00000001",
    "x": None,
}
DATES = {
    "2024-1-5": date(2024, 1, 5),
    "2024-02-29": date(2024, 2, 29),
    "0001-01-01": date(1, 1, 1),
    **dict.fromkeys(["2025-02-29", "2024-01-05T10:00:00", " 2024-01-05"]),
    **dict.fromkeys(["2024/01/05", "24-1-5", "2024-01", "0000-01-01"]),
}
TIMESTAMPS = {
    "2025-03-30T04:30:00.250+02:00": datetime(2025, 3, 30, 2, 30, 0, 250000),
    "2025-10-26T00:30:00Z": datetime(2025, 10, 26, 0, 30),
    "2025-01-01T00:30-0100": datetime(2025, 1, 1, 1, 30),
    **dict.fromkeys(
        ["2025-01-01T00:30:00", "2025-01-01", "2025-13-01T00:00:00Z", "yesterday"]
    ),
}


def apply(spark, function, inputs, dtype="string") -> dict:
    df = make_df(spark, {"given": dtype}, [(value,) for value in inputs]).repartition(2)
    return dict(df.select("given", function("given")).collect())


@pytest.fixture(
    params=[("true", "UTC"), ("false", "Europe/Prague")],
    ids=["ansi", "lenient-with-summer-time"],
)
def any_session(request, spark, configure):
    configure(
        dict(
            zip(["spark.sql.ansi.enabled", "spark.sql.session.timeZone"], request.param)
        )
    )
    return spark


@pytest.mark.parametrize(
    "function, cases",
    [
        (casts.to_number, NUMBERS),
        (casts.to_whole_number, WHOLE_NUMBERS),
        (casts.restate_number, NORMALIZED_NUMBERS),
        (casts.to_date, DATES),
        (casts.to_instant, TIMESTAMPS),
    ],
)
def test_strings_are_parsed_strictly(any_session, function, cases):
    assert apply(any_session, function, cases) == cases


def test_timestamp_truncation_ignores_session_time_zone(any_session):
    timestamps = [
        datetime(2025, 3, 30, 2, 30, 15, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]
    seconds = apply(any_session, casts.whole_seconds, timestamps, "timestamp_ntz")
    hours = apply(any_session, casts.whole_hours, timestamps, "timestamp_ntz")
    assert seconds == {ts: ts.replace(microsecond=0) for ts in timestamps}
    assert hours == {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    }


def amount_strategy(precision: int):
    unscaled_values = st.integers(1, precision).flatmap(
        lambda digits: st.integers(1 - 10**digits, 10**digits - 1)
    )
    return unscaled_values.map(
        lambda unscaled: Decimal(unscaled).scaleb(-10, EXACT_CONTEXT)
    )


def evaluate_on_pairs(spark, function, pairs) -> list:
    df = make_df(spark, {"a": AMOUNT_TYPE, "b": AMOUNT_TYPE}, pairs).repartition(2)
    return df.select("a", "b", function(F.col("a"), F.col("b"))).collect()


@given(
    st.lists(
        st.tuples(amount_strategy(37), amount_strategy(37)), min_size=100, max_size=100
    )
)
def test_add_and_subtract_preserve_ten_decimal_places(spark, pairs):
    assert all(
        result == EXACT_CONTEXT.add(a, b)
        for a, b, result in evaluate_on_pairs(spark, money.add, pairs)
    )
    assert all(
        result == EXACT_CONTEXT.subtract(a, b)
        for a, b, result in evaluate_on_pairs(spark, money.subtract, pairs)
    )


def test_add_returns_null_on_overflow(spark):
    pairs = [(Decimal("2e27"), Decimal("3e27")), (Decimal("9e27"), Decimal("9e27"))]
    assert {row[2] for row in evaluate_on_pairs(spark, money.add, pairs)} == {
        Decimal("5e27"),
        None,
    }


@given(
    st.lists(
        st.tuples(amount_strategy(38), amount_strategy(38)), min_size=100, max_size=100
    )
)
def test_products_are_rounded_once(spark, pairs):
    edge_cases = [
        ("0.0049999999", "1"),
        ("-0.005", "1"),
        ("1e18", "1e18"),
        ("1e18", "999999999999999999.9"),
    ]
    for a, b, result in evaluate_on_pairs(
        spark,
        money.product_to_cents,
        pairs + [tuple(map(Decimal, pair)) for pair in edge_cases],
    ):
        product = EXACT_CONTEXT.quantize(EXACT_CONTEXT.multiply(a, b), Decimal("0.01"))
        assert result == (product if product.copy_abs() < 10**36 else None)
