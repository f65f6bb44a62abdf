"""Text preprocessing steps that derive ``tokens`` and ``starting_verb`` from ``message``.

Each implementation provides ``fitted`` to fit on training data, ``analyse`` to transform a DataFrame, and
``tables`` to save its state with a model. ``Lexicon`` is the basic implementation and ``EnglishSteps`` the richer one.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.functions import english
from labelflow.models.tagger import Tagger
from labelflow.operators.lexicon import Lexicon
from labelflow.operators.lookup import HEAD_ENTRIES, Lookup
from labelflow.operators.morphology import learn_noun_lemmas
from labelflow.sources.storage import checkpoint


@dataclass(frozen=True)
class EnglishSteps:
    """English sentence splitting, tokenisation, suffix-based noun lemmatisation and a verb flag from a trained tagger.

    Before fitting, lemmas come only from the noun dictionary.
    """

    lexicon: Lexicon
    tagger: Tagger
    noun_forms: DataFrame | None = None

    def fitted(self, train_df: DataFrame) -> "EnglishSteps":
        """Return a copy that includes the noun lemmas learned from the training data.

        If the nouns do not fit in the head of a ``Lookup``, words without a lemma are kept as well. The most
        frequent of them are then resolved from the head instead of going through the join for every message.
        """
        tokenised = train_df.select(
            F.flatten(english.tokenise_sentences("message")).alias("tokens")
        )
        words = checkpoint(
            learn_noun_lemmas(tokenised, self.lexicon, with_other_words=True)
        )
        nouns = words.filter("lemma IS NOT NULL")
        return EnglishSteps(
            self.lexicon, self.tagger, nouns if nouns.count() <= HEAD_ENTRIES else words
        )

    @cached_property
    def _lemma_of(self) -> Lookup:
        return Lookup(self.tables()["noun_forms"], HEAD_ENTRIES)

    def analyse(self, df: DataFrame) -> DataFrame:
        flagged = self.tagger.with_starting_verb(df)
        return self._lemma_of.apply(
            flagged, F.flatten("sentences"), "tokens", True
        ).drop("sentences", "leading_tags")

    def tables(self) -> dict[str, DataFrame]:
        noun_forms = self.lexicon.lemmas if self.noun_forms is None else self.noun_forms
        return {
            **self.lexicon.tables(),
            **self.tagger.tables(),
            "noun_forms": noun_forms,
        }


TextSteps = Lexicon | EnglishSteps


def steps_from_tables(tables: Mapping[str, DataFrame]) -> TextSteps:
    lexicon = Lexicon(tables["lemmas"], tables["word_tags"])
    if "noun_forms" not in tables:
        return lexicon
    return EnglishSteps(lexicon, Tagger.from_tables(tables), tables["noun_forms"])
