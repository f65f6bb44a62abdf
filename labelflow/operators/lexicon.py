"""Dictionary-based text preprocessing shared by training and scoring."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.functions import english, text
from labelflow.operators.labels import one_row_per_label
from labelflow.operators.lookup import HEAD_ENTRIES, Lookup
from labelflow.operators.vocabulary import term_statistics
from labelflow.sources.catalog import load_table
from labelflow.sources.tables import SCHEMAS, create_local_dataframe

# Penn Treebank tags for base-form and non-third-person-singular present-tense verbs.
VERB_TAGS = ("VB", "VBP")


class Lexicon:
    """A noun lemma dictionary ``(form, lemma)`` and a part-of-speech dictionary ``(token, tag)``.

    Methods read the ``message`` column and treat null as empty text.
    """

    def __init__(
        self, lemmas: DataFrame, word_tags: DataFrame, head_entries: int = HEAD_ENTRIES
    ):
        self.lemmas = lemmas.select("form", "lemma")
        self.word_tags = word_tags.select("token", "tag")
        self._lemma_of = Lookup(self.lemmas, head_entries)
        self._tag_of = Lookup(self.word_tags, head_entries)
        self._verb_tag_of = Lookup(
            self.word_tags.filter(f"tag IN {VERB_TAGS}"), head_entries
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        lemmas: str | None = None,
        word_tags: str | None = None,
    ) -> "Lexicon":
        """Load each dictionary by path or catalog name, defaulting to a small built-in English list."""

        def load_or_default(
            source: str | None, table_name: str, default_rows: Iterable
        ) -> DataFrame:
            if source:
                return load_table(spark, source)
            return create_local_dataframe(spark, default_rows, SCHEMAS[table_name])

        verbs = [(verb, VERB_TAGS[0]) for verb in english.COMMON_VERBS]
        nouns = english.IRREGULAR_NOUNS.items()
        return cls(
            load_or_default(lemmas, "lemmas", nouns),
            load_or_default(word_tags, "word_tags", verbs),
        )

    def fitted(self, train_df: DataFrame) -> "Lexicon":
        """Return ``self``, since static dictionaries need no fitting."""
        return self

    def tables(self) -> dict[str, DataFrame]:
        return {"lemmas": self.lemmas, "word_tags": self.word_tags}

    def with_markers(self, markers: Sequence[str]) -> "Lexicon":
        """Return a lexicon that tags ``markers``, such as "RT", as verbs when they start a sentence."""
        entries = {(marker.lower(), VERB_TAGS[0]) for marker in markers}
        marker_tags = create_local_dataframe(
            self.word_tags.sparkSession, entries, SCHEMAS["word_tags"]
        )
        return Lexicon(
            self.lemmas,
            self.word_tags.join(marker_tags, "token", "left_anti").union(marker_tags),
        )

    def with_tokens(self, df: DataFrame) -> DataFrame:
        """Add ``tokens``: lower-cased, URL-masked and lemmatised in a single, non-recursive pass."""
        tokens = text.normal_tokens("message")
        return self._lemma_of.apply(df, tokens, "tokens", keep_unknown=True)

    def _with_leading_tags(self, df: DataFrame, tag_lookup: Lookup) -> DataFrame:
        leading_tokens = text.sentence_first_tokens("message")
        lemmatised = self._lemma_of.apply(
            df, leading_tokens, "_leading", keep_unknown=True
        )
        return tag_lookup.apply(lemmatised, "_leading", "_tags")

    def tag_leading_tokens(self, df: DataFrame) -> DataFrame:
        """Return one row per sentence, adding ``sentence_no``, the first ``token`` and its ``tag``."""
        return (
            self._with_leading_tags(df, self._tag_of)
            .selectExpr(
                "*", "posexplode(arrays_zip(_leading, _tags)) AS (sentence_no, _pair)"
            )
            .selectExpr("*", "_pair._leading AS token", "_pair._tags AS tag")
            .drop("_leading", "_tags", "_pair")
        )

    def with_starting_verb(self, df: DataFrame) -> DataFrame:
        """Add ``starting_verb``: whether any sentence starts with a verb, which often indicates a request."""
        return (
            self._with_leading_tags(df, self._verb_tag_of)
            .withColumn(
                "starting_verb", F.expr("exists(_tags, tag -> tag IS NOT NULL)")
            )
            .drop("_leading", "_tags")
        )

    def analyse(self, df: DataFrame) -> DataFrame:
        """Add ``tokens`` and ``starting_verb``, the columns required for feature extraction."""
        return self.with_starting_verb(self.with_tokens(df))

    def lemma_usage(self, df: DataFrame) -> DataFrame:
        """Return the token count and document frequency of each inflected form in the dictionary."""
        surface_tokens = df.select(text.normal_tokens("message").alias("tokens"))
        return self.lemmas.join(
            term_statistics(surface_tokens, max_ngram=1), F.expr("form = term"), "left"
        ).selectExpr(
            "form",
            "lemma",
            "nvl(term_count, 0) AS n_tokens",
            "nvl(doc_freq, 0) AS n_documents",
        )


def starting_verb_by_label(flagged_df: DataFrame) -> DataFrame:
    """Compute the fraction of rows with ``starting_verb`` set, per label and value."""
    label_vector_counts = flagged_df.groupBy("label_values").agg(
        F.expr("count(*) AS n_rows"), F.expr("sum(int(starting_verb)) AS n_flagged")
    )
    return (
        one_row_per_label(label_vector_counts)
        .groupBy("label_no", "label_value")
        .agg(F.expr("sum(n_rows) AS n_rows"), F.expr("sum(n_flagged) AS n_flagged"))
        .selectExpr("*", "n_flagged / n_rows AS share")
    )
