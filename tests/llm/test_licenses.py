import textwrap

import pytest

from ledger_sync.llm import queries
from ledger_sync.llm.license_templates import CUE_PATTERN, TEMPLATES, Template
from ledger_sync.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan, values

# License notices that appear in the sample documents.
SAMPLE_NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": "Released under the MIT License.",
}


@pytest.fixture(scope="module")
def scanner() -> LicenseScanner:
    return LicenseScanner(TEMPLATES, CUE_PATTERN, 0.85)


def test_each_template_matches_only_its_license_even_in_comments(scanner):
    for seed, template in enumerate(TEMPLATES):
        wrapped = "\n# ".join(textwrap.wrap(template.text.upper(), 30))
        for text in (
            template.text,
            f"{generate_text(seed)}\n# {wrapped}\n{generate_text(seed + 500)}",
        ):
            matches = [
                (notice["license"], notice["differences"])
                for notice in scanner.notices(text)
            ]
            assert matches == [(template.license, [])], template.text


def test_modified_notice_reports_differences_and_span(scanner):
    # This modified notice is synthetic test data.
    modified_notice = (
        "Permission is granted, free of cost, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without any restriction'
    )
    text = f"😀 {generate_text(1)} {modified_notice}, {generate_text(2)}"
    (notice,) = scanner.notices(text)
    assert (notice["license"], notice["differences"]) == (
        "MIT",
        ["hereby ->", "charge -> cost", "-> any"],
    )
    assert (
        text[notice["start"] : notice["end"]] == modified_notice
        and 0.85 < notice["similarity"] < 1
    )


@pytest.mark.parametrize(
    "text",
    [
        "She renewed her driving license and reserved all the seats on the right.",
        "Licensed under the Apache License, Version 1.1.",
        "GNU General Public License, version 4",
        "Submit license fees for the software to the general public office.",
        "Redistribution and use in source and binary forms, with or without modification, are not permitted provided"
        " that the following conditions are met",
    ],
)
def test_similar_wording_produces_no_false_positives(scanner, text):
    assert scanner.notices(text) == []


def test_consecutive_notices_are_each_detected_once(scanner):
    notices = scanner.notices("\n".join(list(SAMPLE_NOTICES.values()) * 30))
    assert [notice["license"] for notice in notices] == list(SAMPLE_NOTICES) * 30


def test_custom_templates_must_match_cue_pattern(spark):
    docs = documents(spark, [(1, "For INTERNAL use only!")])
    custom_templates = [Template("House", "For internal use only")]
    with pytest.raises(ValueError, match="House"):
        scan_licenses(docs, custom_templates)
    assert values(
        scan_licenses(docs, custom_templates, cues="internal"), "licenses"
    ) == [["House"]]


def test_handles_edge_cases_and_empty_input(spark, no_docs):
    row_with_notices = (
        20,
        f"{generate_text(5, 60_000)}\nAll rights reserved. MIT license. All rights reserved",
        None,
    )
    results = scan_licenses(
        with_conflicting_columns(
            documents(spark, [*EDGE_CASE_ROWS, row_with_notices, row_with_notices])
        )
    ).collect()
    assert to_multiset(
        (row.doc_id, len(row.notices), *row.licenses) for row in results
    ) == to_multiset(
        [(row[0], 0) for row in EDGE_CASE_ROWS]
        + [(20, 3, "LicenseRef-All-Rights-Reserved", "MIT")] * 2
    )
    assert scan_licenses(no_docs).collect() == []


def test_detects_sample_notices_without_shuffle(spark, samples, sample_texts):
    notices_df = queries.license_notices(spark, samples)
    assert "Exchange" not in get_executed_plan(notices_df)
    assert {row.doc_id: row.licenses for row in notices_df.collect()} == {
        doc_id: ",".join(
            license_id
            for license_id, notice in SAMPLE_NOTICES.items()
            if notice in text
        )
        for doc_id, text in sample_texts.items()
    }
