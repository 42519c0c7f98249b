"""Parse raw pages into documents and staged fields. Each page is processed independently, with no shuffle by key."""

from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_sync.entities import Entity, json_key
from ledger_sync.functions import json_values as J
from ledger_sync.functions.casts import restate_number
from ledger_sync.schemas import LINEAGE

TagRule = Literal["single", "join"]


def select_imports(
    raw_df: DataFrame, resource: str, first: int | None = None, last: int | None = None
) -> DataFrame:
    """Filter the raw log to one resource and import ids from ``first`` to ``last``. The scan skips other pages."""
    pages = raw_df.filter(F.col("resource") == resource)
    if first is not None:
        pages = pages.filter(F.col("import_id") >= first)
    if last is not None:
        pages = pages.filter(F.col("import_id") <= last)
    return pages


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse ``response_json`` into the variant column ``parsed``, which is null for missing or malformed JSON."""
    J.allow_duplicate_keys(pages.sparkSession)
    return pages.withColumn("parsed", J.parse_page(F.col("response_json")))


def read_pages(pages: DataFrame, read: Callable[[Column], Column]) -> DataFrame:
    """Apply ``read`` to each parsed page and add the result as ``content``.

    A page is reparsed losslessly only if the result contains the wide-number marker.
    """
    fast_path, with_fallback = _build_parse_attempts(read)
    return (
        parse_pages(pages)
        .withColumn("content", fast_path)
        .withColumn("content", with_fallback)
        .drop("parsed")
    )


def read_fields(
    pages: DataFrame, fields: Sequence[str], tags: TagRule = "single"
) -> DataFrame:
    """Add each page's :func:`field_texts` as ``content``, and its length as ``elements`` if it is a JSON array."""
    extracted = read_pages(pages, _field_reader(tuple(fields), tags))
    return extracted.withColumns(
        {"elements": F.col("content.elements"), "content": F.col("content.texts")}
    )


def read_documents(
    pages: DataFrame, keys: Sequence[str], read: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per document with its ``pos``. ``content`` is ``read`` applied to a struct of its ``keys``."""
    return explode_content(
        read_pages(
            pages, lambda page: F.transform(J.extract_document_fields(page, keys), read)
        )
    )


def explode_content(pages: DataFrame) -> DataFrame:
    """Explode the ``content`` array into one row per element, with its ``pos``.

    With a plain ``posexplode``, Spark would infer a filter on the array size that parses every page again.
    """
    other_columns = [
        name for name in pages.columns if name not in ("content", "response_json")
    ]
    return pages.select(
        *other_columns, F.posexplode_outer("content").alias("pos", "content")
    ).filter("pos IS NOT NULL")


def explode_pages(pages: DataFrame) -> DataFrame:
    """Return one row per document, with its full JSON as ``document``, its JSON type as ``kind``, and ``n_keys``."""
    J.allow_duplicate_keys(pages.sparkSession)
    documents = explode_content(
        pages.withColumn("content", J.extract_document_json(F.col("response_json")))
    )
    json_type = F.expr(
        """CASE left(content, 1) WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN '"' THEN 'string'
           WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number' END"""
    )
    n_keys = F.array_size(F.array_distinct(F.json_object_keys("content")))
    return documents.withColumns(
        {"kind": json_type, "n_keys": n_keys}
    ).withColumnRenamed("content", "document")


def field_values(
    page: Column, fields: Sequence[str], tags: TagRule = "single"
) -> Column:
    """Extract ``fields`` as an array of JSON values for each document in a parsed page."""
    if tags not in ("single", "join"):
        raise ValueError(f"tags must be 'single' or 'join', not {tags!r}")
    documents = J.extract_document_fields(page, [json_key(field) for field in fields])
    if tags == "join" and "tags" in fields:
        documents = F.transform(
            documents,
            lambda doc: doc.withField(
                "tags", J.to_string_variant(J.joined_tags(doc.tags))
            ),
        )
    exprs = (
        (
            J.unwrap_singleton_array_sql("doc.tags")
            if field == "tags"
            else f"doc.`{json_key(field)}`"
        )
        for field in fields
    )
    return J.transform_array(documents, f"doc -> array({', '.join(exprs)})")


def field_texts(
    page: Column, fields: Sequence[str], tags: TagRule = "single"
) -> Column:
    """Extract ``fields`` as an array of strings for each document in a parsed page."""
    return F.transform(field_values(page, fields, tags), J.texts_of)


def staged_text(entity: Entity, field: str, text: Column) -> Column:
    """Normalize a field's string value for staging. Only numeric ids change, becoming plain digits or null."""
    return restate_number(text) if entity.numeric_id and field == "id" else text


def expand_fields(
    df: DataFrame, entity: Entity, fields: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns, then expand each document's ``content`` array into one string column per field."""
    staged_df = df.selectExpr(
        *keep, *(f"content[{index}] AS `{field}`" for index, field in enumerate(fields))
    )
    return (
        staged_df.withColumn("id", staged_text(entity, "id", F.col("id")))
        if "id" in fields
        else staged_df
    )


def flatten(
    pages: DataFrame,
    entity: Entity,
    fields: Sequence[str] | None = None,
    *,
    keep: Sequence[str] = tuple(LINEAGE),
    tags: TagRule = "single",
) -> DataFrame:
    """Flatten the entity's pages to one staged row per document: the ``keep`` columns, then ``fields`` as strings.

    ``fields`` defaults to all staged fields; selecting fewer avoids decoding the rest. With ``tags="single"`` a
    document with multiple tags is staged without any, while ``"join"`` keeps them all.
    """
    fields = fields or entity.fields
    extracted = read_fields(select_imports(pages, entity.resource), fields, tags)
    return expand_fields(explode_content(extracted), entity, fields, keep)


@lru_cache
def _field_reader(fields: tuple[str, ...], tags: TagRule) -> Callable[[Column], Column]:
    return lambda page: F.struct(
        J.array_length(page).alias("elements"),
        field_texts(page, fields, tags).alias("texts"),
    )


@lru_cache
def _build_parse_attempts(read: Callable[[Column], Column]) -> tuple[Column, Column]:
    """Build the fast-path and fallback expressions. Cached, as this takes longer than running a small micro-batch."""
    content = F.col("content")
    lossless = J.evaluate_once(J.parse_page_lossless(F.col("response_json")), read)
    return read(F.col("parsed")), F.when(
        content.cast("string").contains(J.WIDE_NUMBER_MARKER), lossless
    ).otherwise(content)
