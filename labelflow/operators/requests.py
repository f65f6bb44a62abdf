"""Batch and streaming operators for classification requests ``(request_id, message, sent_at)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.functions.text import URL
from labelflow.operators.labels import one_row_per_label


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Streams use no watermark, so arbitrarily late duplicates are dropped."""
    return requests.dropDuplicates(["request_id"])


def hourly_volume(requests: DataFrame) -> DataFrame:
    """Count total, empty and URL-containing requests per hour of ``sent_at``."""
    # Avoid date_trunc: it converts through the session time zone, which shifts hours in a DST gap.
    hour_start = "make_timestamp_ntz(year(sent_at), month(sent_at), day(sent_at), hour(sent_at), 0, 0)"
    return requests.groupBy(F.expr(f"{hour_start} AS hour_start")).agg(
        F.expr("count(*) AS n_requests"),
        F.expr("count_if(message IS NULL OR message = '') AS n_empty"),
        F.count_if(F.lower("message").rlike(URL)).alias("n_with_url"),
    )


def daily_positives(predictions: DataFrame) -> DataFrame:
    """Count classified requests and positive predictions (exactly 1) per date and label.

    Identical predictions are pre-aggregated by date, so each is exploded into label rows only once.
    """
    with_date = predictions.selectExpr(
        "date(sent_at) AS sent_date", "predicted AS label_values"
    )
    return (
        one_row_per_label(
            with_date.groupBy("sent_date", "label_values").agg(F.expr("count(*) AS n"))
        )
        .groupBy("sent_date", "label_no")
        .agg(
            F.expr("nvl(sum(n), 0) AS n_requests"),
            F.expr("nvl(sum(if(label_value = 1, n, 0)), 0) AS n_positive"),
        )
    )
