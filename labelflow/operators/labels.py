"""Discovering, decoding and checking the annotations in a table of ``(id, categories)``."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.functions import labels as packed
from labelflow.functions.columns import with_pushdown_barrier, quoted


def label_names(categories: DataFrame) -> DataFrame:
    """Extract ``(label_no, label)`` pairs from the labelled row with the lowest id."""
    first_labelled = (
        categories.filter("categories <> ''")
        .orderBy(F.asc_nulls_last("id"), "categories")
        .limit(1)
    )
    return first_labelled.select(
        F.posexplode(packed.extract_label_names("categories")).alias(
            "label_no", "label"
        )
    )


def discover_labels(categories: DataFrame) -> list[str]:
    return [label for _, label in sorted(label_names(categories).collect())]


def validate_label_names(labels: Sequence[str], other_columns: Sequence[str]) -> None:
    """Raise if label names are duplicated or collide with other columns, ignoring case as Spark does."""
    name_counts = Counter(name.lower() for name in [*labels, *other_columns])
    conflicting_labels = sorted(
        {label for label in labels if name_counts[label.lower()] > 1}
    )
    if conflicting_labels:
        raise ValueError(
            f"Label names repeat or clash with other columns: {conflicting_labels}"
        )


def require_decodable(categories: DataFrame, labels: Sequence[str]) -> None:
    """Raise if any ``categories`` string has too many items or a non-digit value."""
    invalid_row = categories.filter(
        packed.is_undecodable(F.col("categories"), len(labels))
    ).first()
    if invalid_row:
        raise ValueError(
            f"Id {invalid_row.id} has a non-digit or surplus label: {invalid_row.categories!r}"
        )


def with_label_values(rows: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Replace the packed ``categories`` column with the decoded ``label_values``."""
    decoded = with_pushdown_barrier(packed.decode("categories", len(labels)))
    return rows.withColumn("label_values", decoded).drop("categories")


def with_label_name(rows: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Insert the ``label`` name after the ``label_no`` column."""
    insert_at = rows.columns.index("label_no") + 1
    label_col = packed.label_at("label_no", labels).alias("label")
    return rows.select(*rows.columns[:insert_at], label_col, *rows.columns[insert_at:])


def one_row_per_label(rows: DataFrame) -> DataFrame:
    """Explode ``label_values`` into one row per label, with ``label_no`` and ``label_value``."""
    digits = F.posexplode(packed.split_label_values("label_values")).alias(
        "label_no", "label_value"
    )
    exploded = rows.select("*", digits).drop("label_values")
    return exploded.withColumn("label_value", packed.digit_value(F.col("label_value")))


def to_label_columns(rows: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Replace ``label_values`` with one integer column per label, placed after the other columns."""
    other_columns = [name for name in rows.columns if name != "label_values"]
    validate_label_names(labels, other_columns)
    label_exprs = [
        f"label_values[{index}] AS {quoted(label)}"
        for index, label in enumerate(labels)
    ]
    parsed = rows.withColumn("label_values", packed.parse_label_values("label_values"))
    return parsed.selectExpr(*map(quoted, other_columns), *label_exprs)


def from_label_columns(rows: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Invert ``to_label_columns``. Any value that is not a single digit is encoded as unknown."""
    other_columns = [quoted(name) for name in rows.columns if name not in labels]
    digit_template = "coalesce(get(split('0123456789', ''), int({})), '?')"
    digits_sql = ", ".join(digit_template.format(quoted(label)) for label in labels)
    return rows.selectExpr(*other_columns, f"concat({digits_sql}) AS label_values")


def find_malformed_labels(categories: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return rows that positional decoding would reject or silently misread, with the error in ``fault``."""
    format_error = with_pushdown_barrier(
        packed.label_format_error(F.col("categories"), labels)
    )
    return categories.withColumn("fault", format_error).filter("fault IS NOT NULL")


def find_conflicts(categories: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the ids and labels with conflicting annotations, with their value range and count.

    Only ids with multiple distinct annotations are exploded into one row per label.
    """
    annotations = (
        with_label_values(categories.filter("id IS NOT NULL"), labels)
        .groupBy("id", "label_values")
        .agg(F.expr("count(*) AS copies"))
    )
    candidate_ids = annotations.groupBy("id").count().filter("count > 1")
    conflicts = (
        one_row_per_label(annotations.join(candidate_ids, "id", "left_semi"))
        .filter("label_value IS NOT NULL")
        .groupBy("id", "label_no")
        .agg(
            F.expr("min(label_value) AS lowest"),
            F.expr("max(label_value) AS highest"),
            F.expr("sum(copies) AS n_annotations"),
        )
        .filter("lowest < highest")
    )
    return with_label_name(conflicts, labels)
