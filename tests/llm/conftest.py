import pytest

from labelflow.llm.corpus import read_corpus_table
from labelflow.sources.tables import create_local_dataframe

# Column names the operators use internally. Input columns with these names must not cause collisions.
CONFLICTING_COLUMNS = (
    "text_hash key bucket block start bytes home kept removed score fingerprint component_id head row size "
    "group order part names kind findings byte_spans token_ids n_rows draw"
).split()


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory for multi-partition ``(doc_id, text)`` DataFrames that include ``CONFLICTING_COLUMNS``."""

    def build(rows, schema="doc_id bigint, text string"):
        extra_columns = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
        return (
            create_local_dataframe(spark, rows, schema)
            .repartition(3)
            .selectExpr("*", *extra_columns)
        )

    return build


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir):
    return [
        tuple(row)
        for row in read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ]
