"""Message classification model combining text preprocessing, a vocabulary, a classifier and label names."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.functions.columns import array_literal
from labelflow.functions.labels import (
    display_name,
    label_at,
    positive_positions,
    parse_label_values,
)
from labelflow.models.forests import Forests
from labelflow.models.growth import ForestParams, fit_forests
from labelflow.models.text_steps import TextSteps, steps_from_tables
from labelflow.models.vectors import term_weights
from labelflow.models.voting import KnnModel, build_candidates
from labelflow.operators.features import (
    DEFAULT_WEIGHTS,
    BlockWeights,
    term_at,
    with_tfidf,
)
from labelflow.operators.labels import with_label_name
from labelflow.operators.vocabulary import Vocabulary, VocabularyParams, fit_vocabulary
from labelflow.sources.storage import checkpoint
from labelflow.sources.tables import create_local_dataframe
from labelflow.sources.versions import VersionStore

FORESTS, NEIGHBOURS = "forests", "neighbours"


@dataclass(frozen=True)
class ModelParams:
    """Tunable hyperparameters; see ``VocabularyParams`` and ``ForestParams``.

    ``classifier`` selects either one random forest per label or ``k``-nearest neighbours (KNN). Tree splits
    are invariant to feature scaling, so ``block_weights`` only affects KNN.
    """

    max_ngram: int = VocabularyParams.max_ngram
    max_df_pct: int = VocabularyParams.max_df_pct
    max_terms: int = VocabularyParams.max_terms
    use_idf: bool = True
    n_trees: int = ForestParams.n_trees
    min_split: float = ForestParams.min_split
    block_weights: BlockWeights = DEFAULT_WEIGHTS
    max_depth: int = ForestParams.max_depth
    seed: int = ForestParams.seed
    max_samples: int = ForestParams.max_samples
    classifier: str = FORESTS
    k: int = 5

    def __post_init__(self):
        if self.classifier not in (FORESTS, NEIGHBOURS):
            raise ValueError(f"The classifier must be {FORESTS} or {NEIGHBOURS}")

    @property
    def rule(self) -> VocabularyParams:
        return VocabularyParams(self.max_ngram, self.max_df_pct, self.max_terms)

    @property
    def forest(self) -> ForestParams:
        return ForestParams(
            self.n_trees, self.max_depth, self.min_split, self.seed, self.max_samples
        )


DEFAULT_PARAMS = ModelParams()


@dataclass(frozen=True)
class MessageModel:
    labels: list[str]
    params: ModelParams
    steps: TextSteps
    vocabulary: Vocabulary
    classifier: Forests | KnnModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: Sequence[str],
        steps: TextSteps,
        params: ModelParams = DEFAULT_PARAMS,
    ) -> "MessageModel":
        """Fit the model on training documents already preprocessed by ``steps``."""
        vocabulary = fit_vocabulary(documents, params.rule)
        if params.classifier == NEIGHBOURS:
            candidates = checkpoint(
                build_candidates(documents, vocabulary, params.use_idf)
            )
            idf = vocabulary.factors(params.use_idf)
            classifier = KnnModel(
                candidates,
                len(labels),
                params.k,
                params.block_weights,
                candidates.count(),
                idf,
            )
        else:
            source = term_weights(vocabulary, params.use_idf)
            classifier = fit_forests(
                documents, len(vocabulary) + 1, params.forest, source
            )
        return cls(list(labels), params, steps, vocabulary, classifier)

    def predict(self, messages: DataFrame, probabilities: bool = True) -> DataFrame:
        """Add ``predicted``, one digit per label. Forests can also add ``probabilities``, which is slower."""
        return self.predict_documents(self.steps.analyse(messages), probabilities)

    def predict_documents(
        self, documents: DataFrame, probabilities: bool = True
    ) -> DataFrame:
        """Like ``predict``, but for documents that are already preprocessed."""
        if self.params.classifier == FORESTS:
            source = term_weights(self.vocabulary, self.params.use_idf)
            return self.classifier.predict(documents, source, probabilities)
        vectors = with_tfidf(documents, self.vocabulary, use_idf=self.params.use_idf)
        return self.classifier.predict(vectors.drop("tokens")).drop("starting_verb")

    def classify(self, messages: DataFrame) -> DataFrame:
        """Add ``predicted``, ``predictions`` keyed by label name, and ``positive_labels`` for display."""
        display_names = [display_name(label) for label in self.labels]
        positives = F.transform(
            positive_positions("predicted"), lambda idx: label_at(idx, display_names)
        )
        prediction_map = F.map_from_arrays(
            array_literal(self.labels, "string"), parse_label_values("predicted")
        )
        scored = self.predict(messages, probabilities=False)
        return scored.withColumns(
            {
                "predictions": prediction_map,
                "positive_labels": F.array_join(positives, "; "),
            }
        )

    def feature_importances(self) -> DataFrame:
        """Return the forests' feature importances per label. The verb flag is the last feature, with a null term."""
        return with_label_name(self.classifier.importances(), self.labels).select(
            "label_no",
            "label",
            "feature_no",
            term_at("feature_no", self.vocabulary).alias("term"),
            "importance",
        )

    def save(self, path: str) -> None:
        """Save the model as Parquet tables. The previous version is replaced only after the write completes."""
        spark = self.classifier.table.sparkSession
        classifier_state = {
            field.name: getattr(self.classifier, field.name)
            for field in fields(self.classifier)
        }
        table = classifier_state.pop("table")
        settings = {
            "labels": self.labels,
            "params": asdict(self.params),
            "fitted": classifier_state,
        }
        VersionStore(spark, path).write_tables(
            {
                "settings": create_local_dataframe(
                    spark, [[json.dumps(settings)]], "json string"
                ),
                "vocabulary": self.vocabulary.to_table(spark).coalesce(1),
                "classifier": table,
                **self.steps.tables(),
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MessageModel":
        """Load the latest model version from ``path``, including its saved text steps and classifier."""
        tables = VersionStore(spark, path).read_tables()
        settings = json.loads(tables["settings"].first().json)
        block_weights = BlockWeights(*settings["params"].pop("block_weights"))
        params = ModelParams(**settings["params"], block_weights=block_weights)
        classifier_cls = KnnModel if params.classifier == NEIGHBOURS else Forests
        classifier = classifier_cls(tables["classifier"], **settings["fitted"])
        vocabulary = Vocabulary.from_table(tables["vocabulary"])
        return cls(
            settings["labels"],
            params,
            steps_from_tables(tables),
            vocabulary,
            classifier,
        )
