"""Decode and validate packed label strings such as ``relevant-1;needs_water-0``.

Decoded labels are stored in one string, ``label_values``, with one character per label: the digit, or
``?`` if the value is unknown. This shuffles an eighth as many bytes as one column per label.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelflow.functions.columns import array_literal

UNKNOWN = "?"


def split_label_items(packed: Column | str) -> Column:
    return F.split(packed, ";")


def extract_label_names(packed: Column | str) -> Column:
    """Extract label names by dropping each item's last two characters (the separator and the digit)."""
    return F.transform(
        split_label_items(packed), lambda item: F.left(item, F.length(item) - 2)
    )


def decode(packed: Column | str, n_labels: int) -> Column:
    """The ``label_values`` of a packed string: by position, each item's last character."""
    last_chars = F.transform(
        split_label_items(packed),
        lambda item: F.when(item != "", F.substring(item, -1, 1)),
    )
    digits = F.regexp_replace(F.array_join(last_chars, "", UNKNOWN), "[^0-9]", UNKNOWN)
    return F.rpad(F.coalesce(digits, F.lit("")), n_labels, UNKNOWN)


def split_label_values(label_values: Column | str) -> Column:
    return F.array_remove(F.split(label_values, ""), "")


def digit_value(character: Column) -> Column:
    """Convert one character of ``label_values`` to an integer, or null if unknown."""
    return F.when(character != UNKNOWN, F.ascii(character) - ord("0"))


def parse_label_values(label_values: Column | str) -> Column:
    """Parse ``label_values`` into an integer array, with null for unknown values."""
    return F.transform(split_label_values(label_values), digit_value)


def positive_positions(label_values: Column | str) -> Column:
    """Return the indices of the labels whose value is exactly 1."""
    indices = F.transform(
        split_label_values(label_values),
        lambda digit, index: F.when(digit == "1", index),
    )
    return F.array_compact(indices)


def is_fully_labelled(label_values: Column | str) -> Column:
    return ~F.contains(label_values, F.lit(UNKNOWN))


def label_at(label_no: Column | str, labels: Sequence[str]) -> Column:
    """Return the label name at an index, or null if the index is out of range."""
    return F.get(array_literal(labels, "string"), label_no)


def label_format_error(packed: Column, labels: Sequence[str]) -> Column:
    """Return the first reason positional decoding would reject or misread a string, or null if it is valid."""
    n_items = F.size(split_label_items(packed))
    terminated = F.concat(packed, F.lit(";"))
    return (
        F.when(packed.isNull() | (packed == ""), "missing")
        .when(n_items < len(labels), "too_few")
        .when(n_items > len(labels), "too_many")
        .when(terminated.rlike(";(?<![0-9];)"), "not_digit")
        .when(
            extract_label_names(packed) != array_literal(labels, "string"), "wrong_name"
        )
        .when(terminated.rlike("[3-9];"), "out_of_range")
    )


def is_undecodable(packed: Column, n_labels: int) -> Column:
    """Check whether decoding would discard an extra item or a non-digit value."""
    return (F.size(split_label_items(packed)) > n_labels) | packed.rlike(
        r"[^0-9;](?:;|\z)"
    )


def display_name(label: str) -> str:
    """Format a label for display: ``first_aid`` becomes ``First Aid``."""
    return re.sub(
        r"[^\W\d]+", lambda match: match[0].capitalize(), label.replace("_", " ")
    )
