"""Deduplicate staging and ledger tables to the latest version of each document."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledger_sync.entities import Entity
from ledger_sync.functions.casts import to_whole_number
from ledger_sync.operators.keyed import all_not_null, latest_per_key
from ledger_sync.schemas import ARRIVAL_ORDER

# The natural key of a document in the source feed, as opposed to a ledger's merge key.
DOCUMENT_KEY = ("account", "id_source")


def filter_valid_ids(staged_df: DataFrame) -> DataFrame:
    """Return the staged rows with an integer id, adding the parsed value as ``id_source``."""
    return staged_df.withColumn("id_source", to_whole_number("id")).filter(
        "id_source IS NOT NULL"
    )


def get_latest_documents(staged_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``fields`` from each document's latest row by arrival order, even if the ledger would reject it."""
    # The aggregate sorts by its keys, so put the id first: it has higher cardinality than the account name.
    return latest_per_key(
        filter_valid_ids(staged_df), ("id_source", "account"), ARRIVAL_ORDER, fields
    )


def get_latest_entries(
    ledger_df: DataFrame, entity: Entity, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the latest ledger row per fully non-null merge key, to avoid double counting."""
    return latest_per_key(
        ledger_df.filter(all_not_null(entity.key)),
        entity.key,
        [entity.surrogate],
        columns,
    )
