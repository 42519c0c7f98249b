"""Identify the individual download runs in the raw log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_sync.operators.sequences import get_id_block, assign_run_numbers

# The same page landing again within this interval is a retry, not a new download.
RETRY_WINDOW = "interval 600 seconds"


def number_download_runs(pages: DataFrame) -> DataFrame:
    """Add each page's ``run_no`` within its account and resource. The input is scanned twice.

    A new run starts when the page number decreases, or when a page repeats outside ``RETRY_WINDOW``.
    """

    def is_new_run(previous: Column, current: Column) -> Column:
        elapsed = F.abs(current.imported_at - previous.imported_at)
        return (current.page < previous.page) | (
            (current.page == previous.page) & (elapsed > F.expr(RETRY_WINDOW))
        )

    keys = ["account", "resource"]
    return assign_run_numbers(
        pages,
        keys,
        ["import_id"],
        get_id_block("import_id"),
        ["page", "imported_at"],
        is_new_run,
    )
