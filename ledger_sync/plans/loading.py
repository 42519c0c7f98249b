"""Merge rows from staging or the raw log into a ledger."""

from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_sync.entities import Entity
from ledger_sync.functions.casts import timestamp_literal
from ledger_sync.operators.audit import UpdaterRule
from ledger_sync.operators.keyed import all_not_null, join_per_key, union_all
from ledger_sync.operators.merge import MergePlan, plan_changes
from ledger_sync.operators.pages import TagRule, expand_fields, select_imports
from ledger_sync.operators.runs import number_download_runs
from ledger_sync.operators.validate import (
    get_valid_rows,
    validate_pages,
    validate_staged_rows,
    cast_and_validate_rows,
)
from ledger_sync.schemas import RAW_LOG
from ledger_sync.session import materialize, temporary_tables
from ledger_sync.sources.ledger import Ledger
from ledger_sync.sources.store import Write

OnError = Literal["stop", "skip_page"]

_PAGE = [name for name in RAW_LOG if name != "response_json"]


@dataclass(frozen=True)
class LoadOptions:
    """Audit and tag handling options for a load.

    ``actor`` defaults to the Spark session user. ``tags="join"`` keeps all of a document's tags instead
    of only a single one, and ``upd_by="actor"`` records the updater instead of repeating the creator.
    """

    actor: str | None = None
    tags: TagRule = "single"
    upd_by: UpdaterRule = "creator"


def plan_merge(ledger: Ledger, rows: DataFrame, options: LoadOptions) -> MergePlan:
    """Plan the upsert of validated, typed rows into a stored ledger."""
    return plan_changes(
        ledger.read(),
        rows,
        ledger.entity,
        options.actor,
        options.upd_by,
        ledger.last_id(),
    )


@temporary_tables()
def merge_staged(
    ledger: Ledger, staged: DataFrame, options: LoadOptions = LoadOptions()
) -> None:
    """Merge staged rows into the ledger. Rows that fail validation are written to ``ledger.refused_rows``."""
    version = ledger.store.next_version()
    invalid_rows = validate_staged_rows(staged, ledger.entity).filter("refused")
    merge_plan = plan_merge(ledger, get_valid_rows(staged, ledger.entity), options)
    ledger.apply(merge_plan, ledger.refused_rows.writing(invalid_rows), version=version)


def load_pages(
    ledger: Ledger,
    raw: DataFrame,
    options: LoadOptions = LoadOptions(),
    on_error: OnError = "stop",
) -> None:
    """Incrementally merge the raw log's unprocessed pages into the ledger.

    A page is invalid if any of its documents fails validation, even if a later page replaces that document. With
    ``"stop"``, the account stops before that page and ``ledger.progress`` records it as ``stop_import_id``; other
    accounts continue. With ``"skip_page"``, the page is written to ``ledger.quarantined_pages``, and pages skipped by
    earlier loads are also recovered. The ledger, progress and quarantine are committed atomically, so retries and
    reruns never apply a page twice.
    """
    load_new_pages(ledger, raw, options, on_error)
    if on_error == "skip_page":
        recover_pages(ledger, raw, options)


@temporary_tables()
def load_new_pages(
    ledger: Ledger,
    raw: DataFrame,
    options: LoadOptions,
    on_error: OnError,
    *together: Write,
) -> None:
    """Merge the pages after each account's watermark, in the same commit as the ``together`` writes."""
    if on_error not in ("stop", "skip_page"):
        raise ValueError(f"on_error must be 'stop' or 'skip_page', not {on_error!r}")
    version = ledger.store.next_version()
    pages = _get_unprocessed_pages(ledger, raw)
    if pages is None:
        return
    rows = materialize(_parse_and_validate_pages(pages, ledger.entity, options.tags))
    invalid_pages = rows.filter("bad_fields IS NOT NULL")

    if on_error == "stop":
        stop_ids = materialize(
            invalid_pages.groupBy("account").agg(
                F.min("import_id").alias("stop_import_id")
            )
        )
        rows = join_per_key(rows, stop_ids, ["account"], "left").filter(
            "nvl(import_id < stop_import_id, true)"
        )
        writes = [
            ledger.progress.writing(
                advance_progress(ledger.progress.read(), rows, stop_ids)
            )
        ]
    else:
        writes = [
            ledger.progress.writing(advance_progress(ledger.progress.read(), rows)),
            _build_quarantine_write(ledger, rows),
        ]
    ledger.apply(
        plan_merge(ledger, rows.filter("pos IS NOT NULL"), options),
        *writes,
        *together,
        version=version,
    )


@temporary_tables()
def load_by_runs(
    ledger: Ledger, raw: DataFrame, options: LoadOptions = LoadOptions()
) -> None:
    """Merge unprocessed pages as if each download run were loaded separately, stopping at its first invalid page.

    That page and the rest of its run are recorded in ``ledger.passed_over``, and merged pages in
    ``ledger.page_states``.
    """
    version = ledger.store.next_version()
    pages = _get_unprocessed_pages(ledger, raw)
    if pages is None:
        return
    rows = materialize(_parse_and_validate_pages(pages, ledger.entity, options.tags))
    page_metadata = rows.filter("nvl(pos, 0) = 0").select(*_PAGE, "bad_fields")
    runs = materialize(number_download_runs(page_metadata))
    run_key = ["account", "run_no"]
    stop_ids = (
        runs.filter("bad_fields IS NOT NULL")
        .groupBy(*run_key)
        .agg(F.min("import_id").alias("stop_import_id"))
    )
    skipped_pages = materialize(
        join_per_key(runs, stop_ids, run_key).filter("import_id >= stop_import_id")
    )

    rows_to_merge = rows.join(skipped_pages, "import_id", "left_anti")
    merge_plan = plan_merge(ledger, rows_to_merge.filter("pos IS NOT NULL"), options)
    ledger.apply(
        merge_plan,
        ledger.progress.writing(
            advance_progress(ledger.progress.read(), page_metadata)
        ),
        ledger.passed_over.writing(
            union_all([ledger.passed_over.read(), skipped_pages])
        ),
        ledger.page_states.writing(
            _summarize_page_states(
                rows_to_merge.withColumn("outdated", F.lit(False)), merge_plan, "merged"
            )
        ),
        version=version,
    )


@temporary_tables()
def recover_pages(
    ledger: Ledger, raw: DataFrame, options: LoadOptions = LoadOptions()
) -> None:
    """Reprocess the pages in ``ledger.passed_over``: quarantine the invalid ones and merge the valid ones.

    A document is skipped as superseded if a later page has already merged its key, so no newer value is overwritten.
    ``raw`` must also contain those later pages. Each page's outcome is recorded in ``ledger.page_states``.
    """
    version = ledger.store.next_version()
    entity = ledger.entity
    pending_pages = ledger.passed_over.read()
    if (min_import_id := pending_pages.agg(F.min("import_id")).first()[0]) is None:
        return
    seen_pages = _with_seen_flag(
        select_imports(raw, entity.resource, min_import_id), ledger.progress.read()
    ).filter("seen")
    pending_flags = pending_pages.select("import_id", F.lit(True).alias("pending"))
    rows = materialize(
        _parse_and_validate_pages(seen_pages, entity, options.tags).join(
            pending_flags, "import_id", "left"
        )
    )

    merged_rows = rows.filter("pending IS NULL").filter(all_not_null(entity.key))
    latest_imports = merged_rows.groupBy(*entity.key).agg(
        F.max("import_id").alias("merged_at")
    )
    pending_rows = join_per_key(
        rows.filter("pending"), latest_imports, entity.key, "left"
    )
    pending_rows = materialize(
        pending_rows.withColumn("outdated", F.expr("nvl(merged_at > import_id, false)"))
    )
    merge_plan = plan_merge(
        ledger, pending_rows.filter("pos IS NOT NULL AND NOT outdated"), options
    )
    ledger.apply(
        merge_plan,
        ledger.passed_over.writing(
            pending_pages.join(pending_rows, "import_id", "left_anti")
        ),
        ledger.page_states.writing(
            _summarize_page_states(pending_rows, merge_plan, "recovered")
        ),
        _build_quarantine_write(ledger, pending_rows),
        version=version,
    )


def get_skipped_pages(
    ledger: Ledger, raw: DataFrame, merged_pages: DataFrame
) -> DataFrame:
    """Return previously skipped pages, plus the unprocessed pages that ``merged_pages`` move the watermark past."""
    unprocessed_pages = _with_seen_flag(
        select_imports(raw, ledger.entity.resource), ledger.progress.read()
    ).filter("NOT seen")
    watermarks = merged_pages.groupBy("account").agg(
        F.max("import_id").alias("last_import_id")
    )
    newly_skipped = (
        _with_seen_flag(unprocessed_pages, watermarks)
        .filter("seen")
        .join(merged_pages, "import_id", "left_anti")
    )
    return union_all([ledger.passed_over.read(), newly_skipped])


def get_stopped_accounts(ledger: Ledger) -> DataFrame:
    """Return the accounts whose load has stopped, with the invalid page's id as ``stop_import_id``."""
    return ledger.progress.read().filter("stop_import_id IS NOT NULL")


def rebuild(
    target: Ledger,
    raw: DataFrame,
    cutoff: datetime,
    options: LoadOptions = LoadOptions(),
) -> None:
    """Rebuild a ledger in an empty store from the pages imported before ``cutoff``."""
    if target.opening or target.store.versions():
        raise ValueError(
            f"a rebuild needs an empty ledger, but {target.store.root} has one"
        )
    load_pages(
        target,
        raw.filter(F.col("imported_at") < timestamp_literal(cutoff)),
        options,
        "skip_page",
    )


def advance_progress(
    progress: DataFrame, processed_pages: DataFrame, stop_ids: DataFrame | None = None
) -> DataFrame:
    """Advance each account's watermark over ``processed_pages``, clearing ``stop_import_id`` once it is reached."""
    progress_dfs = [
        progress,
        processed_pages.selectExpr("account", "import_id AS last_import_id"),
    ]
    watermarks = (
        union_all(
            progress_dfs
            if stop_ids is None
            else [*progress_dfs, stop_ids.select("account", "stop_import_id")]
        )
        .groupBy("account")
        .agg(
            F.max("last_import_id").alias("last_import_id"),
            F.max("stop_import_id").alias("stop_import_id"),
        )
    )
    return watermarks.withColumn(
        "stop_import_id",
        F.expr("if(stop_import_id <= last_import_id, NULL, stop_import_id)"),
    )


def _with_seen_flag(pages: DataFrame, progress: DataFrame) -> DataFrame:
    """Add a ``seen`` flag that is true for pages at or before their account's watermark."""
    joined = join_per_key(
        pages, progress.select("account", "last_import_id"), ["account"], "left"
    )
    return joined.withColumn(
        "seen", F.expr("nvl(import_id <= last_import_id, false)")
    ).drop("last_import_id")


def _build_quarantine_write(ledger: Ledger, rows: DataFrame) -> Write:
    invalid_pages = rows.filter("bad_fields IS NOT NULL").withColumnRenamed(
        "bad_fields", "failed_fields"
    )
    return ledger.quarantined_pages.writing(invalid_pages)


def _summarize_page_states(
    rows: DataFrame, merge_plan: MergePlan, state: str
) -> DataFrame:
    """Return each page's state and merge counts. Documents neither inserted nor ``outdated`` count as updates."""
    insert_counts = merge_plan.inserts.groupBy(
        F.col("first.import_id").alias("import_id")
    ).count()
    page_counts = rows.groupBy("import_id", "account", "resource", "bad_fields").agg(
        F.count("pos").alias("documents"), F.count_if("outdated").alias("superseded")
    )
    return page_counts.join(insert_counts, "import_id", "left").withColumns(
        {
            "state": F.nvl2("bad_fields", F.lit("quarantined"), F.lit(state)),
            "inserted": F.zeroifnull("count"),
            "updated": F.expr("documents - superseded - zeroifnull(count)"),
        }
    )


def _get_unprocessed_pages(ledger: Ledger, raw: DataFrame) -> DataFrame | None:
    """Return the pages after each account's watermark, or None if the ledger is up to date.

    Their minimum id is computed first, from the metadata columns only, so older response bodies are never read.
    """
    resource = ledger.entity.resource
    if not ledger.progress.exists():
        return select_imports(raw, resource)
    unprocessed_pages = _with_seen_flag(
        select_imports(raw, resource), ledger.progress.read()
    ).filter("NOT seen")
    min_import_id = unprocessed_pages.agg(F.min("import_id")).first()[0]
    return (
        None
        if min_import_id is None
        else select_imports(unprocessed_pages, resource, min_import_id)
    )


def _parse_and_validate_pages(
    pages: DataFrame, entity: Entity, tags: TagRule
) -> DataFrame:
    """Parse and validate pages in a single pass over their response bodies.

    A valid page yields its typed documents. An empty or invalid page yields one row with a null ``pos``; for an
    invalid page, that row also holds the body and ``bad_fields``.
    """
    validated_pages = validate_pages(pages, entity, tags=tags).selectExpr(
        *_PAGE,
        "failed_fields AS bad_fields",
        "nvl2(failed_fields, response_json, NULL) AS response_json",
        "nvl2(failed_fields, NULL, content) AS documents",
    )
    passthrough_cols = [*RAW_LOG, "bad_fields", "pos"]
    documents = validated_pages.selectExpr(
        "*", "posexplode_outer(documents) AS (pos, content)"
    )
    staged = expand_fields(documents, entity, entity.ledger_fields, passthrough_cols)
    return cast_and_validate_rows(staged, entity, passthrough_cols).drop(
        "refused", "failed_fields"
    )
