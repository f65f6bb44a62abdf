"""Access to a directory of input tables and the intermediate results common to several queries."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from labelflow.models.classifier import MessageModel
from labelflow.models.tagger import Tagger
from labelflow.operators.cleaning import CleanTable, clean, aggregate_raw_tables
from labelflow.operators.labels import discover_labels
from labelflow.operators.lexicon import Lexicon
from labelflow.operators.requests import deduplicate_requests
from labelflow.operators.splits import train_test_split, usable_rows
from labelflow.operators.vocabulary import Vocabulary, fit_vocabulary
from labelflow.session import run_concurrently
from labelflow.sources.catalog import save_table
from labelflow.sources.csv_files import write_csv
from labelflow.sources.storage import (
    checkpoint,
    create_scratch_folder,
    checkpoint_columnar,
)
from labelflow.sources.tables import read_table, spread


class Dataset:
    """Input tables and derived results. Each query creates its own instance, so no state is shared."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def spread(self, name: str, *keys: str) -> DataFrame:
        """Read a table and distribute it across partitions ahead of expensive per-row processing."""
        return spread(self.table(name), *keys)

    @cached_property
    def output(self) -> str:
        """A new scratch directory for the query's output."""
        return create_scratch_folder(self.spark, "query")

    @cached_property
    def labels(self) -> list[str]:
        return discover_labels(self.table("categories"))

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon(self.table("lemmas"), self.table("word_tags"))

    def annotated_split(self) -> tuple[DataFrame, DataFrame]:
        """Split the tagged sentences into train and test sets for the tagger."""
        return train_test_split(self.spread("tagged_sentences"), "sentence_id")

    def fit_tagger(self) -> Tagger:
        return Tagger.fit(self.annotated_split()[0], self.table("word_tags"))

    def clean(self) -> CleanTable:
        return clean(self.table("messages"), self.table("categories"), self.labels)

    def store_clean(self) -> str:
        """Save the clean table and return its path."""
        save_table(self.clean().wide(), f"{self.output}/clean")
        return f"{self.output}/clean"

    @contextmanager
    def clean_in_catalog(self) -> Iterator[str]:
        """Save the clean table, yield its temporary catalog name, and drop the table on exit."""
        table_name = f"clean_{uuid.uuid4().hex}"
        save_table(self.clean().wide(), f"{self.output}/clean", table_name)
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def tally(self) -> DataFrame:
        return aggregate_raw_tables(
            self.table("messages"), self.table("categories"), self.labels
        )

    def usable_rows(self) -> DataFrame:
        return usable_rows(self.clean().rows)

    def requests(self) -> DataFrame:
        return deduplicate_requests(self.spread("incoming", "request_id"))

    def documents(self) -> DataFrame:
        """Return the ``messages`` table with a ``tokens`` column."""
        return self.lexicon.with_tokens(self.spread("messages"))

    def vocabulary(self) -> Vocabulary:
        """Fit a vocabulary on the full ``messages`` table."""
        return fit_vocabulary(self.documents())

    @cached_property
    def split(self) -> tuple[DataFrame, DataFrame]:
        """The train and test sets, checkpointed so that text analysis runs only once."""
        return train_test_split(
            checkpoint_columnar(self.lexicon.analyse(self.usable_rows()))
        )

    def tokenised_split(self) -> tuple[DataFrame, DataFrame]:
        """Return the same train and test sets as ``split``, without computing ``starting_verb``."""
        return train_test_split(
            checkpoint(self.lexicon.with_tokens(self.usable_rows()))
        )

    def fit_model(self) -> MessageModel:
        return MessageModel.fit(self.split[0], self.labels, self.lexicon)

    def save_model(self, model: MessageModel) -> str:
        """Save a model and return its path."""
        model.save(f"{self.output}/model")
        return f"{self.output}/model"

    def export_csv(self) -> list[str]:
        """Export messages and categories as CSV input for data preparation and return the paths."""
        paths = {name: f"{self.output}/{name}" for name in ("messages", "categories")}
        run_concurrently(
            self.spark, lambda name: write_csv(self.spread(name), paths[name]), paths
        )
        return list(paths.values())
