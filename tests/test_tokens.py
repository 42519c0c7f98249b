"""Tests for token extraction and the token log. All tokens are synthetic."""

from datetime import timedelta
from pathlib import Path

from ledger_sync import schemas
from ledger_sync.functions.tokens import extract_token
from ledger_sync.operators.tokens import with_latest_token
from ledger_sync.plans.landing import append_token_log
from tests.support import JUNE, make_df, values

TOKEN_RESPONSE = '{"access_token":"made-up"}'


def test_extract_token_requires_literal_match_within_prefix_limit(spark):
    cases = {
        TOKEN_RESPONSE: "made-up",
        TOKEN_RESPONSE[:-1]: "made-up",
        '{"old":{"access_token":""},"access_token":"a","access_token":"b"}': "a",
        "🙂" * (4001 - len(TOKEN_RESPONSE)) + TOKEN_RESPONSE: "made-up",
        "🙂" * (4002 - len(TOKEN_RESPONSE)) + TOKEN_RESPONSE: None,
        **dict.fromkeys(
            [
                TOKEN_RESPONSE.replace(":", ": "),
                TOKEN_RESPONSE.upper(),
                TOKEN_RESPONSE[:-2],
                '{"error":"invalid_client"}',
                None,
            ]
        ),
    }
    bodies_df = make_df(spark, {"body": "string"}, [(body,) for body in cases])
    assert dict(bodies_df.select("body", extract_token("body")).collect()) == cases


def test_latest_entry_is_selected_even_when_token_is_null(spark):
    later = JUNE + timedelta(hours=1)
    entries = [
        (1, "first", None, JUNE, None, "tied"),
        (2, "second", None, JUNE, None, "tied"),
        (3, "undated", None, None, None, "no-time"),
        (4, "dated", None, later, None, "no-time"),
        (5, None, None, later, None, "failed"),
        (6, "older", None, JUNE, None, "failed"),
    ]
    accounts_df = make_df(
        spark, schemas.ACCOUNTS, [("tied",), ("no-time",), ("failed",), ("new",)]
    )
    latest_df = with_latest_token(
        accounts_df, make_df(spark, schemas.TOKEN_LOG, entries)
    )
    assert values(latest_df, "account", "token", "outcome") == [
        ("failed", None, "null_token"),
        ("new", None, "no_token"),
        ("no-time", "undated", "ok"),
        ("tied", "second", "ok"),
    ]


def test_append_token_log_does_not_rewrite_existing_files(spark, warehouse):
    timestamp = JUNE + timedelta(seconds=0.9)
    first_batch = [
        (9, "acme", TOKEN_RESPONSE, timestamp, "ann"),
        (4, "acme", None, timestamp, None),
    ]
    append_token_log(
        warehouse.token_log,
        make_df(spark, schemas.TOKEN_RESPONSES, first_batch),
        "loader",
    )
    old_files = {
        file: file.read_bytes() for file in Path(warehouse.root).rglob("*.parquet")
    }

    log_df = append_token_log(
        warehouse.token_log,
        make_df(
            spark, schemas.TOKEN_RESPONSES, [(1, "brno", TOKEN_RESPONSE, timestamp)]
        ),
        "bob",
    )
    assert values(log_df) == [
        (1, None, None, JUNE, "loader", "acme"),
        (2, "made-up", None, JUNE, "ann", "acme"),
        (3, "made-up", None, JUNE, "bob", "brno"),
    ]
    assert old_files and all(
        file.read_bytes() == content for file, content in old_files.items()
    )
