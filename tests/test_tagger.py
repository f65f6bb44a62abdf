import os
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from labelflow.models.tagger import Tagger
from labelflow.operators.lexicon import VERB_TAGS
from labelflow.operators.lookup import Lookup
from labelflow.plans.dataset import Dataset
from tests.support import to_multiset, collect_column

STARTS_WITH_VERB = {
    "Help is coming soon.": False,
    "Help the children.": True,
    "Need is great here.": False,
    "Use of the road is banned.": False,
    "Use the bridge.": True,
    "Visit of the minister was short.": False,
    "Visit the camp today.": True,
    "Water the crops.": True,
    "Water was found near the school.": False,
    "Shelter the children.": True,
    "Shelter for the families is ready.": False,
    "Check my roof.": True,
    "Needs in town are high.": False,
    "Support from the council came late.": False,
    "The road is closed. SUPPORT our teams!": True,
    "": False,
    None: False,
}


@pytest.fixture(scope="module")
def data(spark):
    """Return the smallest sample dataset with enough annotated sentences for training."""
    return Dataset(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="module")
def tagger(data):
    return data.fit_tagger()


def test_second_token_disambiguates_first_token_tag(tagger, data):
    verb_flags = defaultdict(list)
    for row in (
        tagger.with_starting_verb(data.spread("messages"))
        .select("sentences", "leading_tags")
        .collect()
    ):
        for tokens, tag in zip(
            filter(None, row.sentences), row.leading_tags, strict=True
        ):
            verb_flags["".join(tokens[1:2])].append(tag in VERB_TAGS)
            verb_flags[f"^{tokens[0]}"].append(tag in VERB_TAGS)
    assert np.mean(verb_flags["my"]) >= 0.95
    assert (
        np.mean(verb_flags["^send"] + verb_flags["^bring"] + verb_flags["^tell"])
        >= 0.95
    )
    assert (
        np.mean(
            verb_flags["in"] + verb_flags["of"] + verb_flags["from"] + verb_flags["for"]
        )
        <= 0.05
    )


def test_results_are_independent_of_lookup_head_size_and_partitioning(tagger, data):
    test_df = data.annotated_split()[1]
    assert to_multiset(
        replace(tagger, head_entries=50).judge(test_df.repartition(3))
    ) == to_multiset(tagger.judge(test_df))


def test_untrained_tagger_flags_no_starting_verb(table):
    untrained = Tagger.fit(table("tagged_sentences", []), table("word_tags", []))
    assert (
        untrained.with_starting_verb(table("message string", [["Send it"]]))
        .first()
        .starting_verb
        is False
    )


def test_words_resolved_by_lookup_head_generate_no_tail_join_keys(
    tagger, table, monkeypatch
):
    join_keys, original_fn = [], Lookup.with_tail
    monkeypatch.setattr(
        Lookup,
        "with_tail",
        lambda *args: join_keys.extend(collect_column(*args[1:])) or original_fn(*args),
    )
    tagger.with_tags(
        table("sentences array<array<string>>", [[[["the", "water", "qx"]]]]),
        "sentences",
        "tags",
    )
    assert join_keys == [["-", "-x", "-qx", "=qx"]]
