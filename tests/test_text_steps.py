from labelflow.models import text_steps
from labelflow.models.tagger import Tagger
from labelflow.operators import lookup
from tests.support import to_multiset, collect_column


def test_common_words_are_excluded_from_rare_noun_join(table, lexicon, monkeypatch):
    nouns = ["boat", "road", "well", "pump"]
    df = table("message string", [[f"the {noun} of the {noun}s"] for noun in nouns])
    tagger = Tagger.fit(table("tagged_sentences", []), lexicon.word_tags)
    join_keys, original_join = [], lookup.salted_join

    def spy_join(words_df, *args, **kwargs):
        join_keys.extend(collect_column(words_df, "_word"))
        return original_join(words_df, *args, **kwargs)

    monkeypatch.setattr(lookup, "salted_join", spy_join)
    monkeypatch.setattr(text_steps, "HEAD_ENTRIES", 2)
    analysed_df = text_steps.EnglishSteps(lexicon, tagger).fitted(df).analyse(df)
    assert to_multiset(analysed_df.select("tokens")) == to_multiset(
        [[["the", noun, "of", "the", noun]] for noun in nouns]
    )
    assert sorted(join_keys) == sorted([*nouns, *(f"{noun}s" for noun in nouns)])
