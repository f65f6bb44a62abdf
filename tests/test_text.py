import re

import pytest
from pyspark.sql import functions as F

from labelflow.functions import english, text
from labelflow.operators.lexicon import Lexicon
from labelflow.operators.lookup import Lookup
from labelflow.operators.morphology import explode_english_sentences
from labelflow.plans.dataset import Dataset
from tests.support import to_multiset, collect_column, final_plan

ANALYSED = {
    "Send tents!": ("send tent !", True),
    "Children are cold. Need tents.": ("child are cold . need tent .", True),
    "Sent 3.5 tons": ("sent 3.5 tons", False),
    "RT we need first-aid": ("rt we need first-aid", False),
    "at http://a.org/x?y=1, now": ("at urlplaceholder now", False),
    "http://a.org/~me#top": ("urlplaceholder ~ me # top", False),
    "http://a.org http://a.org/b": ("urlplaceholder urlplaceholder", False),
    "Café can't open": ("café can ' t open", False),
    "peoples people": ("people person", False),
    "": ("", False),
    " \t": ("", False),
    None: ("", False),
}

ENGLISH_TOKENS = {
    "They can't go, shouldn't've; it's O'Neil's.": "they ca n't go , should n't 've ; it 's o ' neil 's .",
    '"He said "stay" (or ("go"))."': "`` he said `` stay '' ( or ( `` go '' ) ) . ''",
    "Dr. Lee left the 1st. at 14:30, e.g. a:1": "dr. lee left the 1st . at 14:30 , e.g. a : 1",
    "1,952 kits cost $3.50.... 's n't": "1,952 kits cost $ 3.50 ... . ' s n ' t",
    "first-aid -- see http://a.org/x now": "first-aid - - see urlplaceholder now",
}

ENGLISH_SENTENCES = {
    "Ask Dr. Lee. He knows.": ["ask dr. lee .", "he knows ."],
    "Mr. St. John left at 5 p.m. today! Why? go": [
        "mr. st. john left at 5 p.m. today !",
        "why ?",
        "go",
    ],
    "At 5 a.m.. See http://a.org/dr. Then": [
        "at 5 a.m. .",
        "see urlplaceholder",
        "then",
    ],
    "Head west. Stop, dr.  ": ["head west .", "stop , dr."],
    "Go. \f": ["go .", ""],
    " ": [],
    None: [],
}


@pytest.fixture
def texts(table):
    return lambda messages: table("message string", [[message] for message in messages])


def test_tokens_and_verb_flag(texts, lexicon):
    rows = lexicon.analyse(texts(ANALYSED)).collect()
    assert {
        row.message: (" ".join(row.tokens), row.starting_verb) for row in rows
    } == ANALYSED


def test_built_in_lexicon_analyses_basic_english(spark, texts):
    row = Lexicon.load(spark).analyse(texts(["Help the children"])).first()
    assert (row.tokens, row.starting_verb) == (["help", "the", "child"], True)


def test_lexicon_with_joined_tail_matches_inlined_lexicon(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    inlined_df = dataset.lexicon.analyse(dataset.table("messages"))
    lexicon_with_tail = Lexicon(
        dataset.table("lemmas"), dataset.table("word_tags"), head_entries=1
    )
    joined_df = lexicon_with_tail.analyse(dataset.table("messages"))
    assert joined_df.columns == inlined_df.columns
    assert to_multiset(joined_df) == to_multiset(inlined_df)
    assert "Join" in final_plan(joined_df)
    assert not any(
        operator in final_plan(inlined_df)
        for operator in ("Join", "Exchange", "Python")
    )


def test_oversized_lookup_entry_is_joined_rather_than_inlined(table):
    lookup = Lookup(table("lemmas", [("a", "b" * 2000)]))
    result_df = lookup.apply(
        table("words array<string>", [[["a", "c"]]]), "words", "found"
    )
    assert collect_column(result_df, "found") == [["b" * 2000, None]]
    assert "Join" in final_plan(result_df)


def test_ngrams_of_short_and_long_documents(table):
    documents = table("tokens array<string>", [[[]], [["a"]], [list("abab")]])
    assert collect_column(documents, text.terms("tokens", 3)) == [
        [],
        ["a"],
        ["a", "b", "a", "b", "a b", "b a", "a b", "a b a", "b a b"],
    ]


def test_english_tokens(texts):
    joined_tokens = F.array_join(english.tokens("message"), " ")
    assert (
        dict(texts(ENGLISH_TOKENS).select("message", joined_tokens).collect())
        == ENGLISH_TOKENS
    )


def test_english_sentences(texts):
    sentences = F.transform(
        english.tokenise_sentences("message"), lambda tokens: F.array_join(tokens, " ")
    )
    assert (
        dict(texts(ENGLISH_SENTENCES).select("message", sentences).collect())
        == ENGLISH_SENTENCES
    )


def test_lemmatisation_prefers_lexicon_noun_over_frequent_misspelling(texts, table):
    tags = [
        ("family", "NN"),
        ("box", "NN"),
        ("wolf", "NN"),
        ("house", "NN"),
        ("runs", "VBZ"),
        ("seems", "VBZ"),
    ]
    lexicon = Lexicon(
        table("lemmas", [("children", "child"), ("houses", "home")]),
        table("word_tags", tags),
    )
    plurals = "families boxes wolves firemen children houses seems cats rations"
    # The misspellings are made up for the test.
    corpus = [plurals, *["the familie a boxe a wolve"] * 20, "fireman seem cat"]
    lemmas = (
        explode_english_sentences(texts(corpus), lexicon)
        .filter("tokens[0] = 'families'")
        .first()
        .lemmas
    )
    assert lemmas == "family box wolf fireman child home seems cats rations".split()


def test_first_token_is_extracted_from_sentence_prefix_in_single_pass(texts):
    prefixes = [
        "",
        " ",
        " \f ",
        "\t",
        "\x00 ",
        "É",
        "😀",
        "a-",
        "x.http://a.org/b.",
        "HTTP://a.org ",
        '"',
        "\f",
    ]
    df = texts(
        [
            f"{prefix}Go on.{sep}{prefix}"
            for prefix in prefixes
            for sep in (" ", "\n\t ", "")
        ]
    ).repartition(2)
    sentences = text.sentences(F.lower("message"), r"(?<=[.!?])[ \t\r\n]+")
    expected = F.transform(
        sentences, lambda sentence: F.get(text.normal_tokens(sentence), 0)
    )
    result_df = df.select(
        "message", text.sentence_first_tokens("message").alias("leading")
    )
    assert to_multiset(result_df) == to_multiset(df.select("message", expected))
    assert (
        final_plan(result_df).count("regexp_replace"),
        final_plan(result_df).count("substring_index"),
    ) == (1, 1)
