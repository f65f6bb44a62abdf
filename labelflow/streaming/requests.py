"""Streaming jobs over incoming requests. Each processes a request once, even if it is late or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from labelflow.jobs.upserts import UpsertTable
from labelflow.models.classifier import MessageModel
from labelflow.operators.features import explode_features, with_features
from labelflow.operators.labels import with_label_name
from labelflow.operators.lexicon import Lexicon
from labelflow.operators.requests import (
    daily_positives,
    deduplicate_requests,
    hourly_volume,
)
from labelflow.operators.vocabulary import Vocabulary
from labelflow.sources.catalog import load_table
from labelflow.sources.versions import VersionStore
from labelflow.streaming.arrivals import UNTIL_CAUGHT_UP, Trigger, running_totals, start


class ScoringStream:
    """Appends each request with the saved model's prediction, in the same format as batch scoring."""

    def __init__(self, spark: SparkSession, target: str, model_path: str):
        self._target = target
        self._model = MessageModel.load(spark, model_path)
        self._answers = VersionStore(spark, f"{target}/table")

    def start(
        self, requests: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
    ) -> StreamingQuery:
        return start(deduplicate_requests(requests), self._store, self._target, trigger)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._answers.write(self._model.classify(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self._answers.read_all()


class FeatureStream:
    """Appends each request's non-zero features, computed with a stored vocabulary."""

    def __init__(
        self, spark: SparkSession, target: str, vocabulary_table: str, lexicon: Lexicon
    ):
        self._target, self._lexicon = target, lexicon
        self._vocabulary = Vocabulary.from_table(load_table(spark, vocabulary_table))
        self._features = VersionStore(spark, f"{target}/table")

    def start(
        self, requests: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
    ) -> StreamingQuery:
        return start(deduplicate_requests(requests), self._store, self._target, trigger)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        vectors = with_features(self._lexicon.analyse(batch_df), self._vocabulary)
        self._features.write(explode_features(vectors, ["request_id"]), batch_id)

    def read(self) -> DataFrame:
        return self._features.read_all()


class VolumeStream:
    """Maintains hourly request counts by event time; a late request updates the hour it was sent in."""

    def __init__(self, spark: SparkSession, target: str):
        self._target = target
        self._hours = UpsertTable(spark, f"{target}/table", "hour_start")

    def start(
        self, requests: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
    ) -> StreamingQuery:
        counts = hourly_volume(deduplicate_requests(requests))
        return start(counts, self._hours.upsert, self._target, trigger, "update")

    def read(self) -> DataFrame:
        return self._hours.read()


class PredictedPrevalenceStream:
    """Maintains the percentage of requests that the saved model predicts positive, per day and label."""

    def __init__(self, spark: SparkSession, target: str, model_path: str):
        self._target = target
        self._model = MessageModel.load(spark, model_path)
        self._days = VersionStore(spark, f"{target}/table")

    def start(
        self, requests: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
    ) -> StreamingQuery:
        return start(deduplicate_requests(requests), self._store, self._target, trigger)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = daily_positives(self._model.predict(batch_df, probabilities=False))
        totals = running_totals(counts, ["sent_date", "label_no"], self._days, batch_id)
        prevalence = totals.selectExpr("*", "100D * n_positive / n_requests AS pct")
        self._days.write(with_label_name(prevalence, self._model.labels), batch_id)

    def read(self) -> DataFrame:
        return self._days.read_latest()
