import random
from decimal import Decimal
from itertools import combinations, pairwise

import pytest

from ledger_sync import EXPENSES, INVOICES
from ledger_sync.matching import names
from ledger_sync.matching.bills import match_invoices_to_expenses
from ledger_sync.operators import graphs
from ledger_sync.schemas import AMOUNT_TYPE
from tests.support import to_multiset, make_df, staged, values


@pytest.fixture
def checkpoints(monkeypatch) -> list:
    """Return a list that records each DataFrame checkpointed by a graph operator."""
    checkpointed_dfs = []
    original_checkpoint = graphs.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(graphs, "checkpoint", record_checkpoint)
    return checkpointed_dfs


def test_connected_components_converge_quickly_on_long_paths_stars_and_cycles(
    spark, checkpoints
):
    shuffled_nodes = random.Random(1).sample(range(300), 300)
    components = {
        0: list(pairwise(shuffled_nodes)),
        1000: list(pairwise(range(1000, 1300))),
        2000: [(2500, leaf) for leaf in range(2000, 2500)],
        3000: [(3000, 3001), (3001, 3002), (3002, 3000), (3001, 3000)],
    }
    edges = [edge for component in components.values() for edge in component] + [
        (4000, 4000)
    ]
    result = graphs.connected_components(
        make_df(spark, {"node": "int", "other": "int"}, edges)
    )
    assert values(result) == sorted(
        {
            (node, root)
            for root, component in components.items()
            for edge in component
            for node in edge
        }
    )
    assert len(checkpoints) < 25


def test_resolves_paths_to_roots_and_excludes_cycles(spark, checkpoints):
    amount = Decimal("0.0000000001")
    chain_edges = [(node, node - 1, amount) for node in range(1, 130)]
    rootless_edges = [
        (500, 501, amount),
        (501, 502, amount),
        (502, 500, amount),
        (503, 500, amount),
        (600, 600, Decimal("9e27")),
    ]
    edges = make_df(
        spark,
        {"node": "int", "target": "int", "amount": AMOUNT_TYPE},
        chain_edges + rootless_edges,
    )
    assert values(graphs.resolve_roots(edges)) == [
        (node, 0, node, node * amount) for node in range(1, 130)
    ]
    assert len(checkpoints) < 12


def test_expense_never_matches_invoices_from_same_account(spark):
    def make_invoice(id_source, account, issued_on):
        fields = {
            "id": id_source,
            "your_registration_no": 1,
            "variable_symbol": "07",
            "issued_on": issued_on,
        }
        return staged(id_source, 0, account, **fields)

    invoices = [
        make_invoice(1, "acme", "2025-03-01"),
        make_invoice(2, "acme", "2025-03-01"),
        make_invoice(4, "brno", "2025-03-01"),
        make_invoice(5, "zlin", "2025-03-01"),
        make_invoice(3, "brno", "2025-03-31"),
        make_invoice(6, "brno", "2025-04-01"),
    ]
    expenses = [
        staged(
            i,
            0,
            account,
            id=9,
            supplier_registration_no=1,
            variable_symbol="7",
            issued_on="2025-03-01",
        )
        for i, account in enumerate(["acme", "other"])
    ]
    matches = match_invoices_to_expenses(
        make_df(spark, INVOICES.staging_schema, invoices),
        make_df(spark, EXPENSES.staging_schema, expenses),
    )
    assert values(matches, "expense_account", "invoice_id_source", "candidates") == [
        ("acme", 4, 3),
        ("other", 1, 5),
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_name_similarity_join_matches_brute_force(spark, monkeypatch, threshold):
    def get_trigrams(name):
        normalized = "".join(filter(str.isalnum, name.lower()))
        return {normalized[i : i + 3] for i in range(len(normalized) - 2)}

    monkeypatch.setattr(names, "TILE_SIZE", 3)
    rng = random.Random(3)
    name_variants = {
        (rng.choice("AB"), "".join(rng.choices("aaAbbč𝐱 .", k=rng.randint(1, 14))))
        for _ in range(500)
    }
    expected = []
    for (issuer, a), (other_issuer, b) in combinations(sorted(name_variants), 2):
        intersection = get_trigrams(a) & get_trigrams(b)
        union = get_trigrams(a) | get_trigrams(b)
        if (
            issuer == other_issuer
            and intersection
            and len(intersection) / len(union) >= threshold
        ):
            expected.append((issuer, a, b, len(intersection) / len(union)))

    ledger = make_df(
        spark, {"your_name": "string", "client_name": "string"}, name_variants
    )
    assert len(expected) > 10
    assert to_multiset(
        names.find_similar_client_names(ledger, threshold).collect()
    ) == to_multiset(expected)


def test_long_similar_names_need_few_signatures_and_no_duplicate_candidates(
    spark, monkeypatch
):
    counts = []
    original_candidates = names._candidates

    def record_counts(signatures, threshold):
        counts.extend(
            [signatures.count(), original_candidates(signatures, threshold).count()]
        )
        return original_candidates(signatures, threshold)

    monkeypatch.setattr(names, "_candidates", record_counts)
    name = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=490))
    name_variants = [("A", f"{name[:i]}7{name[i:]}") for i in range(5, 405, 10)]
    ledger = make_df(
        spark, {"your_name": "string", "client_name": "string"}, name_variants
    )
    assert names.find_similar_client_names(ledger).count() == 780
    assert counts[0] < 40 * 150 and counts[1] == 780
