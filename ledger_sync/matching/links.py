"""Graph-based resolution of linked invoices and supplier records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_sync.functions import money
from ledger_sync.functions.casts import to_number, to_whole_number
from ledger_sync.operators.current import DOCUMENT_KEY, get_latest_documents
from ledger_sync.operators.graphs import connected_components, resolve_roots
from ledger_sync.operators.keyed import join_per_key
from ledger_sync.session import checkpoint

SUPPLIER_IDENTIFIERS = ["supplier_registration_no", "supplier_vat_no", "iban"]


def find_document_families(staged: DataFrame) -> DataFrame:
    """Assign each current invoice to a family: a connected component of proformas, final invoices and corrections.

    ``family_id`` is the lowest id in the family. Links to invoices missing from the account are ignored.
    """
    link_cols = ["related_id", "correction_id"]
    targets = F.array_compact(F.array(*(to_whole_number(name) for name in link_cols)))
    invoices = checkpoint(
        get_latest_documents(staged, link_cols).select(
            F.struct(*DOCUMENT_KEY).alias("node"), targets.alias("targets")
        )
    )
    links = invoices.withColumn("target", F.explode("targets")).select(
        "node", _same_account_node("target").alias("other")
    )
    edges = join_per_key(
        links, invoices.select(F.col("node").alias("other")), ["other"], "left_semi"
    )
    components = connected_components(edges)
    families = join_per_key(
        components, components.groupBy("component").count(), ["component"]
    )
    return invoices.join(families, "node", "left").selectExpr(
        "node.*",
        "coalesce(component.id_source, node.id_source) AS family_id",
        "coalesce(count, 1) AS family_size",
    )


def resolve_correction_chains(staged: DataFrame) -> DataFrame:
    """Return each correction with the ``root_id`` of its chain and the ``net_subtotal`` summed along the path.

    A chain is ``complete`` unless its root corrects a missing invoice. A chain that reaches a cycle has a null
    root, depth and amount.
    """
    invoices = checkpoint(
        get_latest_documents(staged, ["correction_id", "subtotal"]).select(
            F.struct(*DOCUMENT_KEY).alias("node"),
            to_whole_number("correction_id").alias("corrects"),
            F.zeroifnull(to_number("subtotal")).alias("amount"),
        )
    )
    corrections = invoices.filter("corrects IS NOT NULL").select(
        "node", _same_account_node("corrects").alias("target"), "amount"
    )
    existing_targets = invoices.selectExpr("node AS target", "true AS linked")
    corrections = checkpoint(
        join_per_key(corrections, existing_targets, ["target"], "left")
    )

    orphans = corrections.filter("linked IS NULL").selectExpr(
        "node", "node AS root", "0 AS depth", "0 AS amount"
    )
    paths = resolve_roots(corrections.filter("linked")).unionByName(orphans)
    roots = invoices.selectExpr(
        "node AS root", "corrects IS NULL AS complete", "amount AS root_amount"
    )
    return (
        corrections.select("node")
        .join(join_per_key(paths, roots, ["root"]), "node", "left")
        .select(
            "node.*",
            F.col("root.id_source").alias("root_id"),
            F.col("depth").cast("int"),
            F.expr("coalesce(complete, false) AS complete"),
            money.add(F.col("amount"), F.col("root_amount")).alias("net_subtotal"),
        )
    )


def resolve_suppliers(staged: DataFrame) -> DataFrame:
    """Group supplier records that are transitively connected by shared identifiers, across all accounts.

    Records that share a value are linked to the one with the lowest key rather than pairwise, so the edge count
    stays linear even for a very common value.
    """
    rows = staged.filter("subject_id IS NOT NULL").withColumn(
        "node", F.struct("account", "subject_id")
    )
    suppliers = checkpoint(rows.select("node", *SUPPLIER_IDENTIFIERS).distinct())
    join_key = ["field", "value"]
    identifiers = suppliers.unpivot("node", SUPPLIER_IDENTIFIERS, *join_key).filter(
        "value IS NOT NULL"
    )
    edges = join_per_key(
        identifiers,
        identifiers.groupBy(*join_key).agg(F.min("node").alias("other")),
        join_key,
    )

    components = connected_components(edges)
    component_sizes = components.groupBy("component").agg(
        F.count("*").alias("cards"), F.count_distinct("node.account").alias("accounts")
    )
    return (
        suppliers.select("node")
        .distinct()
        .join(join_per_key(components, component_sizes, ["component"]), "node", "left")
        .selectExpr(
            "node.*",
            "coalesce(component, node).account AS group_account",
            "coalesce(component, node).subject_id AS group_subject_id",
            "coalesce(cards, 1) AS cards",
            "coalesce(accounts, 1) AS accounts",
        )
    )


def _same_account_node(id_col: str) -> Column:
    """Build the node key of another invoice in the same account."""
    return F.struct("node.account", F.col(id_col).alias("id_source"))
