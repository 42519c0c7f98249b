"""Streaming job that tracks each account's latest token as responses arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_sync.functions.casts import whole_seconds
from ledger_sync.functions.tokens import extract_token
from ledger_sync.operators.keyed import join_per_key, union_all
from ledger_sync.schemas import Schema
from ledger_sync.session import materialize
from ledger_sync.sources.store import SnapshotTable, Store, Write
from ledger_sync.streaming.job import CommittingJob

_RESPONSE_POSITION_TYPE = "struct<received_at: timestamp_ntz, response_id: bigint>"

ACCOUNT_TOKENS: Schema = {
    "account": "string",
    "place": _RESPONSE_POSITION_TYPE,
    "last_success": _RESPONSE_POSITION_TYPE,
    "token": "string",
    "responses": "bigint",
    "failures": "bigint",
    "failures_in_a_row": "bigint",
}


class TokenTracker(CommittingJob):
    """Tracks each account's latest response and the number of failed refreshes since its last success.

    Responses are ordered by ``received_at`` in whole seconds and then by ID, regardless of arrival order. A
    late-arriving success can fall between two failures, so failures after the last success are stored individually.
    """

    order = "response_id"

    def __init__(self, store: Store):
        super().__init__(store)
        self.accounts = SnapshotTable(store, "accounts", ACCOUNT_TOKENS)
        self.open_failures = SnapshotTable(
            store,
            "open_failures",
            {"account": "string", "place": _RESPONSE_POSITION_TYPE},
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        position = F.struct(
            whole_seconds("received_at").alias("received_at"), "response_id"
        )
        tokens_df = stream_df.select(
            "account",
            "response_id",
            position.alias("place"),
            extract_token("body").alias("token"),
        )
        return tokens_df.selectExpr(
            "*",
            "nvl2(token, place, NULL) AS last_success",
            "1L AS responses",
            "nvl2(token, 0L, 1L) AS failures",
        )

    def writes(self, batch_df: DataFrame) -> list[Write]:
        combined_df = union_all(
            [self.accounts.read().drop("failures_in_a_row"), batch_df]
        )
        last_success_df = combined_df.groupBy("account").agg(
            F.max("last_success").alias("last_success")
        )
        failures_df = self.open_failures.read().union(
            batch_df.filter("token IS NULL").select("account", "place")
        )
        open_failures_df = materialize(
            join_per_key(failures_df, last_success_df, ["account"]).filter(
                "last_success IS NULL OR place > last_success"
            )
        )
        accounts_df = (
            union_all(
                [
                    combined_df,
                    open_failures_df.selectExpr("account", "1 AS open_failure"),
                ]
            )
            .groupBy("account")
            .agg(
                F.max_by("token", "place").alias("token"),
                *(F.max(name).alias(name) for name in ("place", "last_success")),
                *(F.sum(name).alias(name) for name in ("responses", "failures")),
                F.count("open_failure").alias("failures_in_a_row"),
            )
        )
        return [
            self.accounts.writing(accounts_df),
            self.open_failures.writing(open_failures_df),
        ]

    def newest_tokens(self) -> DataFrame:
        """Return each account's latest response ID, that response's token, and the response and failure counts."""
        columns = [
            "account",
            "place.response_id",
            "token",
            "responses",
            "failures",
            "failures_in_a_row",
        ]
        return self.accounts.read().select(*columns)
