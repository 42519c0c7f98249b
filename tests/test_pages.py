"""Tests for exploding and flattening pages. The malformed response bodies are synthetic."""

import json
import random
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledger_sync import EXPENSES, INVOICES
from ledger_sync.entities import json_key
from ledger_sync.functions.json_values import WIDE_NUMBER_MARKER
from ledger_sync.operators import queries
from ledger_sync.operators.duckdb_sql import DOCUMENT_KINDS
from ledger_sync.operators.pages import explode_pages, flatten, select_imports
from tests.support import to_multiset, page, raw_log, run_sql, values, write_tables

FINITE_FLOATS = st.floats(allow_nan=False, allow_infinity=False)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | FINITE_FLOATS | st.text('{["\\e1.,ž🙂'),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text("aA.", max_size=2), children, max_size=3),
    max_leaves=6,
)
PAGES = st.lists(JSON_VALUES | st.dictionaries(st.text("ab"), JSON_VALUES), max_size=2)


def parse_json_exact(text: str):
    """Parse the first JSON value in ``text`` at full precision. Reject ``NaN`` and ``Infinity`` as invalid JSON."""
    decoder = json.JSONDecoder(parse_float=Decimal, parse_constant=int)
    return decoder.raw_decode(text.lstrip())[0]


def parse_expected_documents(body: str | None) -> list:
    try:
        parsed = parse_json_exact(body or "")
    except ValueError:
        return []
    return parsed if isinstance(parsed, list) else [parsed]


def assert_round_trip(rows, bodies: dict[int, str | None]) -> None:
    expected = {
        (key, pos): doc
        for key, body in bodies.items()
        for pos, doc in enumerate(parse_expected_documents(body))
    }
    assert len(rows) == len(expected)
    for row in rows:
        document = expected[row.import_id, row.pos]
        assert parse_json_exact(row.document) == document
        assert row.n_keys == (len(document) if isinstance(document, dict) else None)


def stage_json_literals(spark, key: str, literals, entity=EXPENSES, **options) -> dict:
    """Stage each JSON literal under ``key`` and return a mapping from literal to staged value."""
    literals = list(literals)
    pages = (
        page(i, f'[{{"{key}": {literal}}}]', resource=entity.resource)
        for i, literal in enumerate(literals)
    )
    staged_df = flatten(raw_log(spark, *pages), entity, entity.ledger_fields, **options)
    return {
        literals[import_id]: text
        for import_id, text in values(staged_df, "import_id", key)
    }


def test_strings_containing_wide_number_marker_are_preserved(spark):
    texts = [
        f"{WIDE_NUMBER_MARKER}1e3",
        f"{WIDE_NUMBER_MARKER}7",
        WIDE_NUMBER_MARKER,
        WIDE_NUMBER_MARKER * 2,
        f'"{WIDE_NUMBER_MARKER}7',
        WIDE_NUMBER_MARKER + "x" * 499,
    ]
    literals = {
        json.dumps(text, ensure_ascii=escaped): text
        for text in texts
        for escaped in (False, True)
    }
    literals['"\\uFDD05"'] = f"{WIDE_NUMBER_MARKER}5"
    assert stage_json_literals(spark, "subtotal", [*literals, "1e3"]) == literals | {
        "1e3": "1000"
    }
    assert stage_json_literals(spark, "tags", literals, tags="join") == literals

    bodies = dict(
        enumerate(f"[{literal}, 1e3, {{{literal}: {literal}}}]" for literal in literals)
    )
    rows = explode_pages(
        raw_log(spark, *(page(import_id, body) for import_id, body in bodies.items()))
    ).collect()
    assert_round_trip(rows, bodies)
    assert {(row.pos, row.kind) for row in rows} == {
        (0, "string"),
        (1, "number"),
        (2, "object"),
    }


def test_explode_matches_json_parser_on_edge_cases(spark):
    bodies = [
        *[
            None,
            "",
            "[]",
            "<html>",
            '[{"id":1},{"id":2',
            '[{"id":1},',
            "[{'id':1}]",
            '[{"id":NaN}]',
            '[{"id":1},]',
        ],
        *[
            '{"error":"x"}',
            "null",
            ' \n"text" ',
            '[{"id":1},2,null,[3,4],true]',
            '[{"a":1,"a":2,"b":null}]',
        ],
        *[
            '["{\\"id\\":1}"]',
            '["\\u007b}"]',
            '[{"n":12345678901234567890.123456789}]',
            f'[{{"n":{"7" * 60}}}]',
        ],
        *[
            '[{"n":1.00000000000000000000001e400,"text":"1e5,"}]',
            f"0.{'3' * 50}",
            "{1e5:2}",
            "[01e5]",
        ],
    ]
    rows = explode_pages(
        raw_log(spark, *(page(i, body) for i, body in enumerate(bodies)))
    ).collect()
    assert_round_trip(rows, dict(enumerate(bodies)))


@given(st.lists(PAGES, min_size=30, max_size=30))
def test_explode_round_trips_arbitrary_documents(spark, pages):
    bodies = dict(enumerate(map(json.dumps, pages)))
    assert_round_trip(
        explode_pages(
            raw_log(spark, *(page(*item) for item in bodies.items()))
        ).collect(),
        bodies,
    )


def test_explode_matches_json_parser_on_fuzzed_pages(spark):
    rng = random.Random(5)
    valid_body = '[{"id":-0,"number":"a\\u0041","tags":["x"],"note":{"k":[1]}},{"id":"7","note":true,"id":8}]'
    fragments = [*"{}[],:\"\\' \t\n01.e-x", "", "null", "NaN", "e5", "." + "9" * 40]
    bodies = {}
    for key in range(4000):
        bodies[key] = valid_body
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(1, len(bodies[key]))
            bodies[key] = (
                bodies[key][:offset]
                + rng.choice(fragments)
                + bodies[key][offset + rng.choice([0, 0, 1, 3]) :]
            )
    rows = explode_pages(
        raw_log(spark, *(page(*item) for item in bodies.items())).repartition(4)
    ).collect()
    assert len(rows) > 500
    assert_round_trip(rows, bodies)


def test_explode_round_trips_sample_log(spark, data_root):
    folder = str(data_root / "sf0.01")
    rows = queries.explode_pages(spark, folder).collect()
    assert_round_trip(
        rows,
        dict(run_sql(folder, "SELECT import_id, response_json FROM raw_imports")[1]),
    )
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        run_sql(folder, DOCUMENT_KINDS)[1]
    )


@pytest.mark.parametrize("entity, count", [(INVOICES, 82), (EXPENSES, 47)])
def test_each_field_maps_to_its_json_key(spark, entity, count):
    document = {json_key(field): i for i, field in enumerate(entity.fields)}
    staged_df = flatten(
        raw_log(spark, page(1, [document], resource=entity.resource)), entity
    )
    assert staged_df.dtypes == list(entity.staging_schema.items())
    assert values(staged_df, *entity.fields) == [tuple(map(str, range(count)))]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_stages_scalars_as_strings_and_other_values_as_null(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = {
        "true": "true",
        "1.50": "1.5",
        "30.00": "30",
        "0.00000001": "0.00000001",
        '"1.50"': "1.50",
        '" a "': " a ",
        '"[1]"': "[1]",
        '1, "subtotal": 2': "2",
        'null, "Subtotal": 2': None,
        f'"{"🙂" * 500}"': "🙂" * 500,
        **dict.fromkeys(['""', '{"z":1}', "[1]", f'"{"x" * 501}"']),
    }
    assert stage_json_literals(spark, "subtotal", cases) == cases


def test_wide_numbers_preserve_precision(spark):
    cases = {
        "1e3": "1000",
        "-1.50E-3": "-0.0015",
        "12.5e+1": "125",
        "-0e999999": "0",
        "1.234567890123456789012345e10": "12345678901.23456789012345",
        "9" * 45: "9" * 45,
        f"0.{'1' * 45}00": f"0.{'1' * 45}",
        "1e499": "1" + "0" * 499,
        **dict.fromkeys(["1e500", "1e-500", "1e99999"]),
    }
    assert stage_json_literals(spark, "subtotal", cases) == cases


def test_wide_number_has_json_type_number(spark, tmp_path):
    folder = write_tables(
        tmp_path, raw_imports=[page(1, '[{"subtotal": 1e3}, {"subtotal": "1e3"}]')]
    )
    assert values(queries.json_scalar(spark, folder), "json_type", "text") == [
        ("number", "1000"),
        ("string", "1e3"),
    ]


def test_oversized_number_does_not_drop_page(spark):
    raw = raw_log(spark, page(1, f'[{{"id": 1, "total": {"7" * 3000}}}, {{"id": 2}}]'))
    assert values(flatten(raw, INVOICES), "id", "total") == [("1", None), ("2", None)]


def test_multiple_tags_become_null_unless_joined(spark):
    cases = {
        "[]": (None, None),
        '["a"]': ("a", "a"),
        '"a"': ("a", "a"),
        '["a","b"]': (None, "a,b"),
        '["a",null,"",1e2,"a"]': (None, "a,100,a"),
        '[["a"]]': (None, None),
    }
    assert stage_json_literals(spark, "tags", cases) == {
        literal: single for literal, (single, _) in cases.items()
    }
    assert stage_json_literals(spark, "tags", cases, tags="join") == {
        literal: joined for literal, (_, joined) in cases.items()
    }
    with pytest.raises(ValueError, match="tags"):
        flatten(raw_log(spark), INVOICES, tags="all")


def test_invoice_id_is_parsed_as_number_and_expense_id_as_string(spark):
    literals = ['"007"', '"x7"', "7.5"]
    assert list(stage_json_literals(spark, "id", literals, INVOICES).values()) == [
        "7",
        None,
        "7.5",
    ]
    assert list(stage_json_literals(spark, "id", literals, EXPENSES).values()) == [
        "007",
        "x7",
        "7.5",
    ]


def test_non_document_values_produce_rows_with_null_fields(spark):
    raw = raw_log(
        spark,
        page(1, {"error": "x"}),
        page(2, [{"id": 1}, 2, {"id": 3}]),
        page(3, {"id": 4}),
    )
    assert values(flatten(raw, INVOICES), "import_id", "pos", "id") == [
        (1, 0, None),
        (2, 0, "1"),
        (2, 1, None),
        (2, 2, "3"),
        (3, 0, "4"),
    ]


def test_pages_are_selected_by_resource_and_id_range(spark):
    raw = raw_log(
        spark,
        *(
            page(i, "[]", resource="expenses" if i == 3 else "invoices")
            for i in range(6)
        ),
    )
    assert values(select_imports(raw, "invoices", 2, 4), "import_id") == [2, 4]
    assert values(select_imports(raw, "invoices", last=0), "import_id") == [0]
