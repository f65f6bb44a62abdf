"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often lambdas in ``body`` reference it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def span(start: Column, stop: Column) -> Column:
    """Build a struct for the zero-based, half-open interval ``[start, stop)``."""
    return F.struct(start.cast("long").alias("start"), stop.cast("long").alias("stop"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into a sorted array of disjoint spans.

    Starts and stops are sorted independently; there is a gap wherever a start exceeds the previous stop.
    """

    def merge(bounds: Column) -> Column:
        starts, stops = bounds["starts"], bounds["stops"]
        return F.zip_with(
            F.filter(
                starts,
                lambda start, i: F.coalesce(start > F.get(stops, i - 1), F.lit(True)),
            ),
            F.filter(
                stops,
                lambda stop, i: F.coalesce(stop < F.get(starts, i + 1), F.lit(True)),
            ),
            span,
        )

    starts = F.sort_array(spans["start"])
    stops = F.sort_array(spans["stop"])
    return let(F.struct(starts.alias("starts"), stops.alias("stops")), merge)


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["stop"] - x["start"]
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove the given byte spans from ``data``. The spans must be sorted and disjoint."""

    def extract_gaps(data: Column) -> Column:
        return F.zip_with(
            F.array_prepend(spans["stop"].cast("array<int>"), 0),
            F.array_append(spans["start"].cast("array<int>"), F.length(data)),
            lambda start, stop: F.substring(data, start + 1, stop - start).cast(
                "string"
            ),
        )

    return F.array_join(let(data, extract_gaps), "").cast("binary")
