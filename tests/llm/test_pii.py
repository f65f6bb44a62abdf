"""Tests for PII replacement. All names, addresses, numbers and credentials are synthetic."""

import re

import pytest

from labelflow.llm import queries
from labelflow.llm.pii import assign_surrogates, replace_pii
from labelflow.llm.pii_names import GIVEN_NAMES
from tests.llm.corpora import edge_case_rows, generate_text
from tests.support import to_multiset

KEY = "key for tests"
TEXTS = {
    "email": "Write to jo.b-7@mail.example.org, JO.B-7@MAIL.EXAMPLE.ORG or иван@mail.example.org.",
    "phone": "Call +1 (017) 555-0142 or 017-555-0142, not +49 30 5550123.",
    "card": "Pay with 4111 1111 1111 1111 (4111111111111111).",
    "iban": "Account DE89 3704 0044 0532 0130 00.",
    "other": 'From 203.0.113.77 with token = "0f9c2ab47d61e8350f9c2ab4" and number 000-12-3456',
    "names": "Mary Holt met John Holt. Later Mary and Dr. Quill thanked Mr Holt.",
    "scripts": "Иван Петров и Анна Петрова, Ελένη Παππάκη.",
    "long": f"{generate_text(1, 25_000)} jo.b-7@mail.example.org",
}
CLEAN = [
    *edge_case_rows(),
    (
        1,
        "Version 1.2.3.4.5 of the Apache License came out on 2004-01-15 at 300.1.1.1. Ask Mary. Paul Paul.",
    ),
]


def shape(text):
    return re.sub(
        "[a-z]",
        "a",
        re.sub("[A-Z]", "A", re.sub("[а-я]", "я", re.sub("[0-9]", "9", text))),
    )


@pytest.fixture(scope="module")
def docs(documents):
    return documents(
        [*enumerate(TEXTS.values(), 100), *CLEAN, *[(None, TEXTS["card"])] * 2]
    )


@pytest.fixture(scope="module")
def rows(docs):
    return replace_pii(docs, KEY).collect()


@pytest.fixture(scope="module")
def result(rows):
    rows_by_id = {row.doc_id: row for row in rows}
    return {name: rows_by_id[doc_id] for doc_id, name in enumerate(TEXTS, 100)}


def get_surrogates(row):
    return [replacement.surrogate for replacement in row.replacements]


@pytest.mark.parametrize(
    ("name", "kinds"),
    [
        ("email", ["email"] * 3),
        ("phone", ["phone"] * 3),
        ("card", ["card"] * 2),
        ("iban", ["iban"]),
        ("other", ["ipv4", "secret", "ssn"]),
    ],
)
def test_replaces_identifiers_and_preserves_format(result, name, kinds):
    assert [replacement.kind for replacement in result[name].replacements] == kinds
    assert shape(result[name].text) == shape(TEXTS[name])
    assert all(
        surrogate in result[name].text and surrogate not in TEXTS[name]
        for surrogate in get_surrogates(result[name])
    )


def test_surrogates_are_consistent_across_formats_and_documents(result):
    lower, upper, other = get_surrogates(result["email"])
    assert [lower.upper(), lower.split("@")[1], [lower]] == [
        upper,
        other.split("@")[1],
        get_surrogates(result["long"]),
    ]
    international, national, foreign = (
        re.sub(r"\D", "", surrogate) for surrogate in get_surrogates(result["phone"])
    )
    assert international == f"1{national}" and foreign.startswith("49")
    assert (
        get_surrogates(result["card"])[0].replace(" ", "")
        == get_surrogates(result["card"])[1]
    )


def test_check_digits_are_valid(result):
    digits = map(int, reversed(get_surrogates(result["card"])[1]))
    assert (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits)
        )
        % 10
        == 0
    )
    iban = get_surrogates(result["iban"])[0].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_name_surrogates_preserve_gender_script_and_coreference(result):
    female_name, surname, male_name, *_, doctor_surname, _ = get_surrogates(
        result["names"]
    )
    expected = f"{female_name} {surname} met {male_name} {surname}. Later {female_name} and Dr. {doctor_surname} thanked Mr {surname}."
    assert result["names"].text == expected
    assert (
        female_name in GIVEN_NAMES["latin", "female"]
        and male_name in GIVEN_NAMES["latin", "male"]
    )
    assert (
        len(
            {
                female_name,
                male_name,
                surname,
                doctor_surname,
                "Mary",
                "John",
                "Holt",
                "Quill",
            }
        )
        == 8
    )

    (
        cyrillic_male_name,
        male_surname,
        cyrillic_female_name,
        female_surname,
        greek_name,
        greek_surname,
    ) = get_surrogates(result["scripts"])
    assert (
        cyrillic_male_name in GIVEN_NAMES["cyrillic", "male"]
        and cyrillic_female_name in GIVEN_NAMES["cyrillic", "female"]
    )
    assert (
        female_surname in (f"{male_surname}а", f"{male_surname[:-2]}ая")
        and male_surname != "Петров"
    )
    assert greek_name in GIVEN_NAMES["greek", "female"] and greek_surname.endswith("η")


def test_rows_without_pii_are_unchanged(rows, result):
    assert to_multiset(
        (row.doc_id, row.text) for row in rows if row.n_replaced == 0
    ) == to_multiset(CLEAN)
    assert [row.text for row in rows if row.doc_id is None and row.n_replaced] == [
        result["card"].text
    ] * 2


def test_surrogates_are_deterministic_per_key(docs, rows, result, monkeypatch):
    monkeypatch.setattr("labelflow.llm.corpus.MAX_BROADCAST_BYTES", 0)
    assert to_multiset(
        replace_pii(docs.repartition(5), KEY).select("text")
    ) == to_multiset((row.text,) for row in rows)
    assert (
        replace_pii(docs, "another key").filter("doc_id = 102").first().text
        != result["card"].text
    )


def test_surrogates_avoid_collisions_in_small_value_spaces(table):
    entities = [("ipv4", ".".join(f"{i:04}")) for i in range(3000)] + [
        ("email", f"{vowel}@a.co") for vowel in "aeiou"
    ]
    entities += [("surname", f"Name{i}") for i in range(600)] + [("surname", "Ashford")]
    assignments = assign_surrogates(
        table("kind string, entity string", entities), KEY
    ).collect()
    assert to_multiset((row.kind, row.entity) for row in assignments) == to_multiset(
        entities
    )
    assert len(
        {(row.kind, row.surrogate) for row in assignments} - set(entities)
    ) == len(entities)


def test_empty_input_returns_no_rows(documents):
    assert replace_pii(documents([]), KEY).collect() == []


def test_query_replaces_all_identifiers_and_preserves_other_text(
    spark, sample_dir, sample_texts
):
    pii_pattern = r"\w[\w.]*@[\w.]+\w|\+1 \(\d+\) [\d-]+|\b\d{16}\b|\d+\.\d+\.\d+\.\d+|\b[0-9a-fA-F]{40}\b"
    replaced = dict(
        queries.pii_surrogates(spark, sample_dir).select("doc_id", "text").collect()
    )
    assert any(re.search(pii_pattern, text) for _, text in sample_texts)
    for doc_id, text in sample_texts:
        assert not set(re.findall(pii_pattern, text)) & set(
            re.findall(pii_pattern, replaced[doc_id])
        )
        assert re.split(pii_pattern, text) == re.split(pii_pattern, replaced[doc_id])
