"""Validate raw CSV records against the CSV grammar and parse the valid ones.

Spark's CSV reader silently repairs stray quotes, so records are validated with regexes instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADERS = {"messages": "id,message,original,genre", "categories": "id,categories"}
VALIDATION_STATUSES = ["header", "bad_quoting", "bad_field_count", "bad_id", "accepted"]

# A field is either fully quoted with inner quotes doubled, or has no quotes, commas or line breaks.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
VALID_ID_PATTERN = r'\A("?)(?:-?[0-9]{1,18})?\1,'


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``verdict``, the first matching validation status. Records of an unknown ``kind`` are dropped."""
    csv_text = F.col("csv_text")
    headers = F.create_map(
        *(F.lit(part) for entry in HEADERS.items() for part in entry)
    )
    header = headers[F.col("kind")]
    delimiters = F.regexp_replace(csv_text, r'"[^"]*+"|[^",]++', "")
    status = (
        F.when(csv_text == header, "header")
        .when(~csv_text.rlike(RECORD_PATTERN), "bad_quoting")
        .when(delimiters != F.regexp_replace(header, "[^,]", ""), "bad_field_count")
        .when(~csv_text.rlike(VALID_ID_PATTERN), "bad_id")
        .otherwise("accepted")
    )
    return records.filter(F.col("kind").isin(*HEADERS)).withColumn("verdict", status)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse accepted records into typed columns. Empty fields and fields of the other ``kind`` are null."""
    raw_fields = F.regexp_extract_all(
        F.expr("csv_text || ','"), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    # Strip the enclosing quotes and unescape doubled quotes.
    fields = F.transform(
        raw_fields, lambda field: F.regexp_replace(field, r'\A"|"("?)', "$1")
    )
    accepted = (
        validate_records(records)
        .filter("verdict = 'accepted'")
        .withColumn("fields", fields)
    )
    field_exprs = [
        f"if(kind = '{kind}', nullif(get(fields, {index}), ''), NULL) AS {name}"
        for kind, header in HEADERS.items()
        for index, name in enumerate(header.split(","))
        if name != "id"
    ]
    return accepted.selectExpr(
        "record_id",
        "kind",
        "try_cast(nullif(get(fields, 0), '') AS bigint) AS id",
        *field_exprs,
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return invalid records unchanged, with a rejection ``reason``. Header rows are not rejected."""
    validated = validate_records(records).withColumnRenamed("verdict", "reason")
    return validated.filter("reason NOT IN ('accepted', 'header')")


def count_records_by_status(records: DataFrame) -> DataFrame:
    """Count the records with each validation status, per file and kind."""
    status_counts = [
        F.expr(f"count_if(verdict = '{status}') AS n_{status}")
        for status in VALIDATION_STATUSES
    ]
    per_file = validate_records(records).groupBy("file_id", "kind")
    return per_file.agg(F.expr("count(*) AS n_records"), *status_counts)
