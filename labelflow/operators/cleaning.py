"""Build the clean table from raw messages and packed labels, and audit the cleaning step."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.functions.labels import UNKNOWN, is_fully_labelled
from labelflow.operators.labels import (
    discover_labels,
    from_label_columns,
    to_label_columns,
    with_label_values,
)
from labelflow.operators.skew import find_hot_keys, key_counts, salted_join
from labelflow.sources.tables import spread

TEXT_COLUMNS = ["message", "original", "genre"]
MESSAGE_COLUMNS = ["id", *TEXT_COLUMNS]
CLEAN_COLUMNS = [*MESSAGE_COLUMNS, "label_values"]


@dataclass(frozen=True)
class CleanTable:
    """Distinct rows of ``CLEAN_COLUMNS`` and their label names. Ids are not necessarily unique."""

    rows: DataFrame
    labels: list[str]

    def wide(self) -> DataFrame:
        """Return the wide storage format: the message columns, then one integer column per label."""
        return to_label_columns(self.rows, self.labels)

    @classmethod
    def from_wide(
        cls, df: DataFrame, extra_columns: Sequence[str] = ()
    ) -> "CleanTable":
        """Read the wide storage format, treating all but the message and extra columns as labels."""
        labels = [
            name
            for name in df.columns
            if name not in {*MESSAGE_COLUMNS, *extra_columns}
        ]
        return cls(from_label_columns(df, labels), labels)


def outer_merge(
    messages: DataFrame,
    categories: DataFrame,
    hot_ids: DataFrame | None = None,
    has_repeats: bool = True,
) -> DataFrame:
    """Full outer join messages and annotations on id. ``matched`` indicates which sides each row came from."""
    joined = salted_join(
        messages, categories, "id", "full", hot_ids, "matched", has_repeats=has_repeats
    )
    return joined.withColumn(
        "matched",
        F.expr(
            "decode(matched, 'left', 'messages_only', 'right', 'categories_only', 'both')"
        ),
    )


def empty_as_null(messages: DataFrame) -> DataFrame:
    return messages.selectExpr(
        "id", *(f"nullif({name}, '') AS {name}" for name in TEXT_COLUMNS)
    )


def normalise_sides(
    messages: DataFrame, categories: DataFrame, labels: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Normalise both inputs for deduplication and joining.

    An annotation with no id or values produces the same all-null clean row as an all-null message.
    It is moved to the message side so that joining deduplicated inputs produces no duplicates.
    """
    is_blank = f"id IS NULL AND label_values = '{UNKNOWN * len(labels)}'"
    annotations = with_label_values(
        spread(categories.select("id", "categories")), labels
    )
    blank_annotations = (
        with_label_values(categories, labels).filter(is_blank).select("id")
    )
    return (
        empty_as_null(messages).unionByName(
            blank_annotations, allowMissingColumns=True
        ),
        annotations.filter(f"NOT ({is_blank})"),
    )


def fill_missing_labels(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Set every label to unknown for rows with no matching annotation."""
    return df.fillna({"label_values": UNKNOWN * len(labels)})


def deduplicate_with_counts(
    messages: DataFrame, categories: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Return the clean rows with ``copies``, the number of times each would appear in a join of the raw inputs.

    Each side is deduplicated before the join, so duplicates cause no fan-out.
    """
    normalised_messages, annotations = normalise_sides(messages, categories, labels)
    joined = outer_merge(
        normalised_messages.groupBy(MESSAGE_COLUMNS).agg(F.expr("count(*) AS n_texts")),
        annotations.groupBy("id", "label_values").agg(
            F.expr("count(*) AS n_annotations")
        ),
        find_hot_keys(messages, categories, "id"),
        has_repeats=False,
    )
    return fill_missing_labels(joined, labels).selectExpr(
        *CLEAN_COLUMNS, "coalesce(n_texts, 1) * coalesce(n_annotations, 1) AS copies"
    )


def clean(
    messages: DataFrame, categories: DataFrame, labels: Sequence[str] | None = None
) -> CleanTable:
    """Join, decode and deduplicate the inputs. Unmatched rows from both sides are kept and padded with nulls."""
    labels = discover_labels(categories) if labels is None else list(labels)
    return CleanTable(
        deduplicate_with_counts(messages, categories, labels).drop("copies"), labels
    )


def tally(clean_df: DataFrame) -> DataFrame:
    """Count clean rows (``n_rows``) and non-null messages (``n_messages``) per genre and label vector.

    All label statistics are derived from this small aggregate.
    """
    return clean_df.groupBy("genre", "label_values").agg(
        F.expr("count(*) AS n_rows"), F.expr("count(message) AS n_messages")
    )


def aggregate_raw_tables(
    messages: DataFrame, categories: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Compute the ``tally`` counts from the raw inputs without building the clean table.

    Messages are pre-aggregated by id and genre, so no text passes through the join and a
    frequently forwarded message is reduced to one row per genre.
    """
    normalised_messages, annotations = normalise_sides(messages, categories, labels)
    message_counts = (
        normalised_messages.distinct()
        .groupBy("id", "genre")
        .agg(F.expr("count(*) AS n_rows"), F.expr("count(message) AS n_messages"))
    )
    return aggregate_message_counts(message_counts, annotations, labels)


def aggregate_message_counts(
    message_counts: DataFrame, annotations: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Join message counts per id and genre to decoded annotations, then sum by genre and label vector."""
    joined = fill_missing_labels(
        message_counts.join(annotations.distinct(), "id", "full"), labels
    )
    return joined.groupBy("genre", "label_values").agg(
        F.expr("sum(nvl(n_rows, 1)) AS n_rows"),
        F.expr("sum(nvl(n_messages, 0)) AS n_messages"),
    )


def count_rows_per_id(messages: DataFrame, categories: DataFrame) -> DataFrame:
    """Count, per id, the rows in each input and the rows that a full outer join would produce."""
    return (
        key_counts(messages, categories, "id")
        .groupBy(F.expr("_key AS id"))
        .agg(
            F.expr("sum(n_left) AS n_messages"), F.expr("sum(n_right) AS n_categories")
        )
        .selectExpr(
            "*",
            "if(id IS NOT NULL AND least(n_messages, n_categories) > 0,"
            " n_messages * n_categories, n_messages + n_categories) AS n_joined",
        )
    )


def find_non_one_to_one_ids(messages: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the ids that do not match exactly one message to exactly one annotation."""
    return count_rows_per_id(messages, categories).filter(
        "id IS NULL OR n_messages <> 1 OR n_categories <> 1"
    )


def reconcile_counts(
    messages: DataFrame, categories: DataFrame, clean_counts: DataFrame
) -> DataFrame:
    """Return a one-row reconciliation of counts from raw inputs to usable rows, given the clean table's ``tally``."""
    is_incomplete = ~is_fully_labelled("label_values")
    after_cleaning = clean_counts.select(
        F.expr("n_rows AS n_clean"),
        F.expr("n_rows - n_messages AS n_without_message"),
        F.when(is_incomplete, F.col("n_rows")).alias("n_incomplete_labels"),
        F.when(~is_incomplete, F.col("n_messages")).alias("n_usable"),
    )
    before_cleaning = count_rows_per_id(messages, categories).drop("id")
    all_counts = before_cleaning.unionByName(after_cleaning, allowMissingColumns=True)
    return all_counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in all_counts.columns)
    )
