"""Extract document line items. They are never staged, so they are read directly from the raw log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_sync.entities import Entity, json_key
from ledger_sync.functions import json_values as J
from ledger_sync.functions import money
from ledger_sync.functions.casts import to_number
from ledger_sync.operators.current import DOCUMENT_KEY, get_latest_documents
from ledger_sync.operators.pages import field_texts, read_documents, select_imports

LINE_FIELDS = ("name", "quantity", "unit_price", "vat_rate")


def extract_line_items(
    raw_df: DataFrame, entity: Entity, fields: Sequence[str] = ()
) -> DataFrame:
    """Return the typed line items of each document's latest version, numbered from 1.

    Each line includes ``amount`` (quantity times unit price) and its document's ``fields`` as strings.
    """
    field_names = ("id", *fields)
    json_keys = [json_key(name) for name in field_names]

    def extract_content(document: Column) -> Column:
        header_values = J.texts_of(F.array(*(document[key] for key in json_keys)))
        lines = F.when(
            J.array_length(document.lines) > 0, field_texts(document.lines, LINE_FIELDS)
        )
        return F.struct(header_values.alias("texts"), lines.alias("lines"))

    documents = read_documents(
        select_imports(raw_df, entity.resource), [*json_keys, "lines"], extract_content
    ).selectExpr(
        "*",
        "content.lines",
        *(
            f"content.texts[{index}] AS {name}"
            for index, name in enumerate(field_names)
        ),
    )
    lines = get_latest_documents(documents, ["import_id", *fields, "lines"]).select(
        *DOCUMENT_KEY,
        "import_id",
        *fields,
        F.posexplode("lines").alias("index", "line"),
    )
    line_exprs = (f"line[{index}] AS {name}" for index, name in enumerate(LINE_FIELDS))
    flattened = lines.selectExpr(
        *DOCUMENT_KEY, "index + 1 AS line_no", "import_id", *fields, *line_exprs
    )
    typed = flattened.withColumns(
        {name: to_number(name) for name in LINE_FIELDS if name != "name"}
    )
    return typed.withColumn(
        "amount", money.product_to_cents(F.col("quantity"), F.col("unit_price"))
    )
