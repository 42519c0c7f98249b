"""Build access token log entries and select the token to use for a download."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_sync.functions.casts import whole_seconds
from ledger_sync.functions.tokens import extract_token
from ledger_sync.operators.audit import resolve_actor
from ledger_sync.operators.ids import assign_ids


def build_token_log_entries(
    responses: DataFrame, token_log: DataFrame, actor: str | None
) -> DataFrame:
    """Build one token log entry per response, with a null token if the response has none.

    Ids are assigned on ``response_id`` alone so that tokens are never written to the checkpoint directory.
    """
    token_ids = assign_ids(
        responses.select("response_id"), ["response_id"], "token_id", after=token_log
    )
    entries = responses.select(
        "response_id",
        extract_token("body").alias("token"),
        F.lit(None).cast("string").alias("used_flg"),
        whole_seconds("received_at").alias("crtd_dt"),
        F.coalesce("app_user", resolve_actor(actor)).alias("crtd_by"),
        "account",
    )
    return token_ids.join(entries, "response_id").drop("response_id")


def with_latest_token(accounts: DataFrame, token_log: DataFrame) -> DataFrame:
    """Add each account's latest ``token_id``, ``token`` and ``crtd_dt``, and an ``outcome``.

    A null timestamp sorts as the latest, and ties are broken by the highest id. There is no fallback to an
    older token: the outcome is ``ok``, ``null_token`` if the latest token is null, or ``no_token`` if no entry exists.
    """
    entry = F.struct(F.isnull("crtd_dt"), "crtd_dt", "token_id", "token")
    latest_entries = token_log.groupBy("account").agg(F.max(entry).alias("entry"))
    outcome = (
        F.when(F.isnull("token_id"), "no_token")
        .when(F.isnull("token"), "null_token")
        .otherwise("ok")
    )
    tokens = latest_entries.select(
        "account", "entry.token_id", "entry.token", "entry.crtd_dt"
    )
    return accounts.join(tokens, "account", "left").withColumn("outcome", outcome)
