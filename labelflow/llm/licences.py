"""Licence detection with a trained paragraph classifier, without running Python on the executors.

A multinomial logistic regression over sparse word unigrams and bigrams predicts each paragraph's licence
family, or ``unknown``. Its probabilities are calibrated on held-out texts. A prediction is confirmed
only if the paragraph is also similar to a template of that family. Inference is a single projection of
SQL expressions, with the weights embedded as a literal, and needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.functions.columns import (
    array_literal,
    with_pushdown_barrier,
    build_hash_lookup,
)
from labelflow.llm import licence_texts
from labelflow.llm.corpus import create_literal_table
from labelflow.llm.expressions import let
from labelflow.session import run_concurrently
from labelflow.sources.storage import checkpoint

UNKNOWN = "unknown"
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.7
# A fragment of a long notice is scored as if it had at least this many bigrams.
MIN_FRAGMENT_BIGRAMS = 8
MAX_TEMPLATES = 5_000
MAX_FEATURES = 20_000
MAX_BACKGROUND_PARAGRAPHS = 2_000
VARIANTS_PER_TEXT = 12
DROPPED_WORDS_PCT = 10
LINE_WORDS = 9
CALIBRATION_FOLDS = 4
TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)
UNKNOWN_LOGIT_BIASES = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)

# N-grams made up only of stop words and numbers are excluded from the vocabulary.
STOP_WORDS = frozenset(
    "a all an and any are as at be by c can for had has have he her his i in is it its may me no not of on one "
    "or she that the this to v was which with you".split()
)


def split_paragraphs(text: Column | str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^\r\n]++"), 0)


def words(paragraph: Column | str) -> Column:
    normalised = F.replace(F.lower(paragraph), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalised, F.lit(r"[\p{L}\p{N}]++"), 0)


def bigrams(tokens: Column) -> Column:
    pairs = F.transform(
        tokens, lambda word, i: F.concat(word, F.lit(" "), F.get(tokens, i + 1))
    )
    return F.array_distinct(F.array_compact(pairs))


def ngrams(tokens: Column) -> Column:
    return F.concat(F.array_distinct(tokens), bigrams(tokens))


def template_similarity(paragraph_bigrams: Column, templates: Column) -> Column:
    """Return the highest bigram overlap coefficient between a paragraph and any template."""
    n_bigrams = F.greatest(F.size(paragraph_bigrams), F.lit(MIN_FRAGMENT_BIGRAMS))
    overlaps = F.transform(
        templates,
        lambda template: F.try_divide(
            F.size(F.array_intersect(paragraph_bigrams, template)),
            F.least(F.size(template), n_bigrams),
        ),
    )
    return F.coalesce(F.array_max(overlaps), F.lit(0.0))


def _content_words(ngram: str) -> list[str]:
    return [
        word
        for word in ngram.split(" ")
        if word not in STOP_WORDS and not word.isdigit()
    ]


def _softmax(logits: Column) -> Column:
    exp_logits = let(
        F.array_max(logits),
        lambda max_logit: F.transform(logits, lambda logit: F.exp(logit - max_logit)),
    )
    return let(
        exp_logits,
        lambda exps: let(
            _array_sum(exps), lambda total: F.transform(exps, lambda x: x / total)
        ),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


@dataclass(frozen=True)
class Regression:
    """Logistic regression weights per n-gram and class, plus intercepts. Class 0 is ``unknown``."""

    weights: dict[str, list[float]]
    intercepts: list[float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        n_classes: int,
        vocabulary: list[str],
        reg_param: float,
    ) -> "Regression":
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "ngrams", "features", binary=True
        )
        estimator = LogisticRegression(
            family="multinomial", regParam=reg_param, standardization=False, maxIter=30
        )
        model = estimator.fit(
            vectorizer.transform(examples).select("features", "label")
        )
        n_unseen = n_classes - model.numClasses
        columns = zip(*model.coefficientMatrix.toArray().tolist(), strict=True)
        weights = [
            [round(weight, 4) for weight in column] + [0.0] * n_unseen
            for column in columns
        ]
        intercepts = [
            round(float(value), 4) for value in model.interceptVector.toArray()
        ]
        return cls(
            dict(zip(vocabulary, weights, strict=True)),
            intercepts + [min(intercepts)] * n_unseen,
        )

    def logits(self, terms: Column) -> Column:
        lookup_weights = build_hash_lookup(self.weights, "array<double>")
        term_weights = F.array_compact(
            F.transform(terms, lambda term: lookup_weights(term))
        )
        return F.aggregate(
            term_weights,
            array_literal(self.intercepts, "double"),
            lambda total, row: F.zip_with(total, row, lambda a, b: a + b),
        )

    def calibrated(self, temperature: float, unknown_bias: float) -> "Regression":
        weights = {
            term: [weight / temperature for weight in row]
            for term, row in self.weights.items()
        }
        unknown_intercept, *family_intercepts = (
            intercept / temperature for intercept in self.intercepts
        )
        return replace(
            self,
            weights=weights,
            intercepts=[unknown_intercept + unknown_bias, *family_intercepts],
        )


def _fit_calibration(
    held_out: DataFrame, regression: Regression
) -> tuple[float, float]:
    """Grid-search the temperature and ``unknown`` logit bias that minimise log loss on held-out examples."""
    calibrated_logits = F.transform(
        "logits",
        lambda logit, i: logit / F.col("temperature")
        + (i == 0).cast("int") * F.col("shift"),
    )
    best = (
        held_out.select(
            "label",
            with_pushdown_barrier(regression.logits(F.col("ngrams"))).alias("logits"),
        )
        .withColumn("temperature", F.explode(F.lit(list(TEMPERATURES))))
        .withColumn("shift", F.explode(F.lit(list(UNKNOWN_LOGIT_BIASES))))
        .groupBy("temperature", "shift")
        .agg(
            F.avg(-F.log(let(calibrated_logits, _softmax)[F.col("label")])).alias(
                "loss"
            )
        )
        .orderBy("loss", "temperature", "shift")
        .first()
    )
    return (best.temperature, best.shift) if best else (1.0, 0.0)


def _sample_background_paragraphs(
    docs: DataFrame, templates: Column, max_paragraphs: int
) -> DataFrame:
    """Sample and tokenise up to ``max_paragraphs`` paragraphs that match no template, at most one per document."""
    texts = docs.filter("text != ''").select(
        "text", F.xxhash64("text", "doc_id").alias("draw")
    )
    sampled_paragraph = let(
        split_paragraphs("text"),
        lambda paragraphs: F.get(
            paragraphs, F.pmod(F.hash("draw"), F.greatest(F.size(paragraphs), F.lit(1)))
        ),
    )
    is_sampled = (
        F.pmod("draw", F.lit(docs.count() // (2 * max_paragraphs + 1) + 1)) == 0
    )
    sample = (
        texts.filter(is_sampled)
        .select(sampled_paragraph.alias("text"), "draw")
        .orderBy("draw")
        .limit(max_paragraphs)
    )
    tokenised = (
        checkpoint(sample)
        .dropna()
        .select("text", with_pushdown_barrier(words("text")).alias("words"))
    )
    similarity = let(
        bigrams(F.col("words")),
        lambda paragraph_bigrams: template_similarity(paragraph_bigrams, templates),
    )
    return tokenised.filter(similarity < MIN_SIMILARITY)


def _variants(labelled: DataFrame) -> DataFrame:
    """Augment each text with random word dropout variants and, if it is long, simulated hard-wrapped lines."""
    line_words_sql = f"{LINE_WORDS} + variant % 4"
    dropout_sql = f"filter(words, (_, i) -> variant = 0 OR pmod(hash(text, variant, i), 100) >= {DROPPED_WORDS_PCT})"
    lines_sql = f"""if(size(words) < 2 * {LINE_WORDS}, array(), transform(
        sequence(1, size(words) - ({line_words_sql}) + 1, {line_words_sql}), first -> slice(words, first, {line_words_sql})))"""
    copies = labelled.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS_PER_TEXT - 1)))
    )
    return copies.selectExpr(
        "label", "text", f"explode(array({dropout_sql}) || {lines_sql}) AS words"
    )


@dataclass(frozen=True)
class LicenceModel:
    """Licence classifier: class names, a calibrated regression, and each class's templates as bigram lists."""

    classes: list[str]
    regression: Regression
    templates: list[list[list[str]]]

    @classmethod
    def fit(
        cls,
        spark: SparkSession,
        background: DataFrame | None = None,
        templates: Sequence[tuple[str, str]] | None = None,
        hard_negatives: Sequence[str] = tuple(licence_texts.HARD_NEGATIVES),
        max_background: int = MAX_BACKGROUND_PARAGRAPHS,
        reg_param: float = 1e-4,
    ) -> "LicenceModel":
        """Train on ``(family, text)`` templates, by default those in ``licence_texts``.

        The ``unknown`` class is trained on ``hard_negatives`` and at most ``max_background`` paragraphs
        from the ``background`` documents. A quarter of the texts is held out for calibration, and the
        final weights are fitted on all examples.
        """
        templates = licence_texts.templates() if templates is None else templates
        if not 0 < len(templates) <= MAX_TEMPLATES:
            raise ValueError(f"Give from 1 to {MAX_TEMPLATES} templates")
        classes = [UNKNOWN, *sorted({family for family, _ in templates})]
        rows = [(classes.index(family), text) for family, text in templates] + [
            (0, text) for text in hard_negatives
        ]
        labelled = create_literal_table(
            spark, rows, "label int, text string"
        ).withColumn("words", with_pushdown_barrier(words("text")))
        ngram_rows = labelled.select(
            "label", bigrams(F.col("words")), ngrams(F.col("words"))
        ).collect()
        templates_by_class = [
            [
                text_bigrams
                for label, text_bigrams, _ in ngram_rows
                if label == class_id > 0
            ]
            for class_id in range(len(classes))
        ]
        vocabulary = sorted(
            {
                term
                for _, _, terms in ngram_rows
                for term in terms
                if _content_words(term)
            }
        )
        if len(vocabulary) > MAX_FEATURES:
            raise ValueError(
                f"The templates have more than {MAX_FEATURES} distinct n-grams"
            )

        examples = _variants(labelled)
        if background is not None:
            all_templates = array_literal(
                [
                    template
                    for class_templates in templates_by_class
                    for template in class_templates
                ],
                "array<string>",
            )
            background_sample = _sample_background_paragraphs(
                background, all_templates, max_background
            )
            examples = examples.unionByName(
                background_sample.withColumn("label", F.lit(0))
            )
        is_held_out = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
        examples = checkpoint(
            examples.withColumn("words", with_pushdown_barrier(F.col("words"))).select(
                "label",
                ngrams(F.col("words")).alias("ngrams"),
                is_held_out.alias("held_out"),
            )
        )
        calibration_model, final_model = run_concurrently(
            spark,
            lambda train_df: Regression.fit(
                train_df, len(classes), vocabulary, reg_param
            ),
            [examples.filter("NOT held_out"), examples],
        )
        return cls(
            classes,
            final_model.calibrated(
                *_fit_calibration(examples.filter("held_out"), calibration_model)
            ),
            templates_by_class,
        )

    def findings(
        self, text: Column | str, min_probability: float, min_similarity: float
    ) -> Column:
        """Return a finding for each paragraph classified as a licence family; see ``scan_licences``.

        Paragraphs with no content word from the vocabulary have no features and are skipped before scoring.
        """
        content_words = sorted(
            {word for term in self.regression.weights for word in _content_words(term)}
        )
        paragraphs = F.transform(
            split_paragraphs(text),
            lambda paragraph, i: F.struct(
                i.alias("no"), words(paragraph).alias("words")
            ),
        )
        with_features = F.filter(
            paragraphs,
            lambda paragraph: F.exists(
                paragraph["words"], lambda word: word.isin(content_words)
            ),
        )

        def classify(paragraph: Column) -> Column:
            probabilities = let(
                self.regression.logits(ngrams(paragraph["words"])), _softmax
            )
            best = F.array_max(
                F.transform(
                    probabilities,
                    lambda p, i: F.struct(p.alias("probability"), i.alias("label")),
                )
            )
            return paragraph.withField("best", best)

        def build_finding(paragraph: Column) -> Column:
            label = paragraph["best"]["label"]
            templates = array_literal(self.templates, "array<array<string>>")[label]
            return F.struct(
                paragraph["no"].alias("paragraph_no"),
                array_literal(self.classes, "string")[label].alias("family"),
                F.round(paragraph["best"]["probability"], 3).alias("probability"),
                F.round(
                    let(
                        bigrams(paragraph["words"]),
                        lambda paragraph_bigrams: template_similarity(
                            paragraph_bigrams, templates
                        ),
                    ),
                    3,
                ).alias("similarity"),
            )

        candidates = F.filter(
            F.transform(with_features, classify),
            lambda paragraph: (paragraph["best"]["label"] > 0)
            & (paragraph["best"]["probability"] >= min_probability),
        )
        return F.transform(
            F.transform(candidates, build_finding),
            lambda finding: finding.withField(
                "confirmed", finding["similarity"] >= min_similarity
            ),
        )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect licence statements in every paragraph (non-empty line) of each row's text.

    ``findings`` lists ``(paragraph_no, family, probability, similarity, confirmed)`` for each paragraph whose
    predicted family reaches ``min_probability``. ``families`` lists the confirmed families, sorted.
    ``licence`` is the confirmed family with the highest ``probability`` (the last alphabetically on ties),
    or ``unknown`` with a null probability if none is confirmed. Null text is treated as empty, ``doc_id``
    may be null or duplicated, and other columns are ignored.
    """
    scanned = docs.select(
        "doc_id",
        with_pushdown_barrier(
            model.findings("text", min_probability, min_similarity)
        ).alias("findings"),
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    best = F.array_max(
        F.transform(
            confirmed,
            lambda finding: F.struct(
                finding["probability"].alias("p"), finding["family"].alias("family")
            ),
        )
    )
    return scanned.select(
        "doc_id",
        F.coalesce(best["family"], F.lit(UNKNOWN)).alias("licence"),
        best["p"].alias("probability"),
        F.sort_array(F.array_distinct(confirmed["family"])).alias("families"),
        "findings",
    )
