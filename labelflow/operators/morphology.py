"""Rule-based English tokenisation, with suffix-based lemmatisation for out-of-dictionary nouns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.functions import english
from labelflow.operators.lexicon import Lexicon
from labelflow.operators.lookup import Lookup
from labelflow.sources.storage import checkpoint

NOUN_TAG = "NN"
MIN_UNLISTED_LEMMA_LENGTH = 4


def learn_noun_lemmas(
    tokenised: DataFrame, lexicon: Lexicon, with_other_words: bool = False
) -> DataFrame:
    """Return ``(form, lemma, n_tokens)`` for every word with a lemma, even if absent from ``tokens``.

    The noun dictionary takes precedence, followed by the shortest singular that is one suffix change
    away and tagged as a noun in ``word_tags``. Words missing from ``word_tags`` fall back to the shortest
    singular of at least four characters in ``tokens``, so a misspelling never overrides a known noun.
    If ``with_other_words`` is set, the remaining ``tokens`` are included with a null lemma.
    """
    word_counts = checkpoint(
        tokenised.selectExpr("explode(tokens) AS word").groupBy("word").count()
    )

    def pluralise(singulars: DataFrame, rank: int) -> DataFrame:
        form = F.explode(english.plural_candidates(F.col("lemma"))).alias("form")
        return singulars.toDF("lemma").select(form, "lemma", F.lit(rank).alias("rank"))

    noun_plurals = pluralise(
        lexicon.word_tags.filter(F.col("tag") == NOUN_TAG).select("token"), 1
    )
    corpus_plurals = pluralise(
        word_counts.filter(F.length("word") >= MIN_UNLISTED_LEMMA_LENGTH).select(
            "word"
        ),
        2,
    )
    untagged_plurals = corpus_plurals.join(
        lexicon.word_tags, F.expr("form = token"), "left_anti"
    )
    return (
        lexicon.lemmas.withColumn("rank", F.lit(0))
        .union(noun_plurals)
        .union(untagged_plurals)
        .groupBy("form")
        .agg(F.expr("min_by(lemma, (rank, length(lemma))) AS lemma"))
        .join(
            word_counts, F.expr("form = word"), "full" if with_other_words else "left"
        )
        .selectExpr("nvl(form, word) AS form", "lemma", "nvl(count, 0) AS n_tokens")
    )


def explode_english_sentences(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Explode ``message`` into one row per sentence, with ``sentence_no``, ``tokens`` and ``lemmas``."""
    explode_expr = F.posexplode(english.tokenise_sentences("message")).alias(
        "sentence_no", "tokens"
    )
    sentences = checkpoint(df.select("*", explode_expr).drop("message"))
    lemma_lookup = Lookup(
        checkpoint(learn_noun_lemmas(sentences, lexicon).filter("n_tokens > 0"))
    )
    return lemma_lookup.apply(sentences, "tokens", "lemmas", keep_unknown=True)
