import pytest

from labelflow.llm import queries
from labelflow.llm.licences import LicenceModel, scan_licences
from tests.llm.corpora import edge_case_rows, generate_text
from tests.support import to_multiset

# None of these phrasings appear in the templates.
HELD_OUT = {
    "This library is released under the MIT licence, see the file COPYING.": "MIT",
    "Our code is licensed under the Apache License, version 2.0, unless noted.": "Apache",
    "The game is distributed under the terms of the GNU General Public License, version 2 or later.": "GPL",
    "The codec is licensed under the GNU Lesser General Public License v2.1.": "LGPL",
    "THE SERVER IS RELEASED UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE!": "AGPL",
    "Photo by a visitor, licensed under CC BY-SA 4.0.": "CC-BY-SA",
    "These slides are licensed under CC BY-NC 4.0": "CC-BY-NC",
    "Open access article licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY",
    " * Redistribution and use in source and binary forms, with or without": "BSD",
    "Everything here is released under the Mozilla Public License, version 2.0.": "MPL",
    "© 2031 Example Press. All Rights Reserved.": "proprietary",
    "The data is released under the CC0 1.0 Universal Public Domain Dedication.": "public-domain",
    "My fishing license expired under the old law.": "unknown",
    "The general released a public statement about version 3 of the plan.": "unknown",
    "Researchers at MIT released a new battery.": "unknown",
    "An Apache helicopter was available under the contract.": "unknown",
}
STATED_IN_SAMPLE = {
    "GNU General Public License": "GPL",
    "All rights reserved": "proprietary",
    "CC BY-NC": "CC-BY-NC",
    "MIT License": "MIT",
    "Apache License": "Apache",
}


@pytest.fixture(scope="module")
def model(spark, documents):
    return LicenceModel.fit(
        spark,
        background=documents(
            [*edge_case_rows(), (1, "Released under the MIT License.")]
        ),
    )


def test_classifies_held_out_phrasings(documents, model):
    rows = (
        scan_licences(documents(list(enumerate(HELD_OUT))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert dict(zip(HELD_OUT, (row.licence for row in rows), strict=True)) == HELD_OUT


def test_scans_every_paragraph_of_long_text(documents, model):
    text = f"All rights reserved.\r\n\n{generate_text(1, 30_000).replace(' ka ', chr(10))}\nReleased under the MIT License."
    row = scan_licences(documents([(1, text)]), model).first()
    assert row.families == ["MIT", "proprietary"]
    assert [finding.paragraph_no for finding in row.findings] == [
        0,
        text.count("\n") - 1,
    ]


def test_prediction_requires_template_confirmation(documents, model):
    row = scan_licences(
        documents([(1, "Lesser General GNU Lesser LGPL license")]), model
    ).first()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("LGPL", False)
    ]
    assert (row.licence, row.probability, row.families) == ("unknown", None, [])


def test_edge_case_rows_have_unknown_licence(documents, model):
    licences_df = scan_licences(documents(edge_case_rows()), model).select(
        "doc_id", "licence"
    )
    assert to_multiset(licences_df) == to_multiset(
        (doc_id, "unknown") for doc_id, _ in edge_case_rows()
    )
    assert scan_licences(documents([]), model).collect() == []


def test_query_finds_exactly_the_stated_licences(spark, sample_dir, sample_texts):
    expected = {
        doc_id: sorted(
            family for phrase, family in STATED_IN_SAMPLE.items() if phrase in text
        )
        for doc_id, text in sample_texts
    }
    assert any(expected.values())
    assert (
        dict(
            queries.licence_scan(spark, sample_dir)
            .select("doc_id", "families")
            .collect()
        )
        == expected
    )
