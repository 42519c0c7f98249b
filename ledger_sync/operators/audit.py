"""Audit columns for ledger rows: who created a row and when, and when it was last loaded."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_sync.functions.casts import whole_seconds

UpdaterRule = Literal["creator", "actor"]


def resolve_actor(actor: str | None) -> Column:
    """Return the given actor, defaulting to the current Spark user."""
    return F.current_user() if actor is None else F.lit(actor)


def stamp_insert(df: DataFrame, timestamp: Column, actor: str | None) -> DataFrame:
    """Set audit columns on new rows. Both times use ``timestamp``; an existing ``crtd_by`` overrides ``actor``."""
    now = whole_seconds(timestamp)
    creator = (
        F.coalesce("crtd_by", resolve_actor(actor))
        if "crtd_by" in df.columns
        else resolve_actor(actor)
    )
    return df.withColumns(
        {"upd_dt": now, "upd_by": creator, "crtd_dt": now, "crtd_by": creator}
    )


def stamp_update(
    df: DataFrame, timestamp: Column, actor: str | None, upd_by: UpdaterRule = "creator"
) -> DataFrame:
    """Update the audit columns of rows where ``timestamp`` is not null, leaving other rows unchanged.

    ``crtd_dt`` never changes, and a null ``crtd_by`` is filled with the actor. By default ``upd_by`` copies
    ``crtd_by`` to match existing ledgers; ``upd_by="actor"`` records who actually made the update.
    """
    if upd_by not in ("creator", "actor"):
        raise ValueError(f"upd_by must be 'creator' or 'actor', not {upd_by!r}")
    creator = F.coalesce("crtd_by", resolve_actor(actor))
    audit_values = {
        "upd_dt": whole_seconds(timestamp),
        "upd_by": creator if upd_by == "creator" else resolve_actor(actor),
        "crtd_by": creator,
    }
    return df.withColumns(
        {name: F.nvl2(timestamp, value, name) for name, value in audit_values.items()}
    )
