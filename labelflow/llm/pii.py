"""Replace PII with realistic surrogates using only Spark SQL.

Mentions are detected by regex or from a list of given names, then normalised to entities. Each entity maps
to one surrogate across the corpus, which preserves coreference, and collision checks keep distinct entities
distinct. Only mentions are shuffled for this; the texts are read twice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.functions.columns import with_pushdown_barrier
from labelflow.llm.corpus import (
    DOC_KEY_COLUMNS,
    ROW_BYTES,
    broadcast_if_small,
    select_keyed_text,
    materialise,
    join_doc_attributes,
)
from labelflow.llm.pii_detection import (
    GIVEN_NAME,
    normalise_mention,
    classify_mention,
    mention_pattern,
    extract_person_names,
)
from labelflow.llm.pii_names import GIVEN_NAMES
from labelflow.llm.pii_surrogates import (
    generate_surrogate,
    build_given_name_mapping,
    format_surrogate,
    replace_matches,
)
from labelflow.sources.storage import checkpoint

ATTEMPTS_PER_LEVEL = 4
MAX_COLLISION_LEVEL = 32

GivenNames = Mapping[tuple[str, str], Sequence[str]]


def find_mentions(docs: DataFrame, given_names: GivenNames = GIVEN_NAMES) -> DataFrame:
    """Return ``(doc_id, text_hash, mention_no, mention, kind, entity)`` for each PII mention.

    The kinds are ``email``, ``phone``, ``card``, ``iban``, ``ssn``, ``ipv4``, ``secret``, ``given_name`` and
    ``surname``. If a text contains a person's full name, either part alone is also a mention in that text.
    """
    known_names = [name for names in given_names.values() for name in names]
    matches = F.regexp_extract_all("text", mention_pattern(F.col("names")), 0)
    return (
        select_keyed_text(docs)
        .withColumn(
            "names",
            with_pushdown_barrier(extract_person_names(F.col("text"), known_names)),
        )
        .select(
            *DOC_KEY_COLUMNS,
            "names",
            F.posexplode(matches).alias("mention_no", "mention"),
        )
        .withColumn(
            "kind",
            with_pushdown_barrier(
                classify_mention(F.col("mention"), F.col("names"), known_names)
            ),
        )
        .withColumn("entity", normalise_mention(F.col("kind"), F.col("mention")))
        .drop("names")
    )


def assign_surrogates(
    entities: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Return ``(kind, entity, surrogate)`` for each distinct entity, with surrogates unique within a kind.

    A candidate is rejected if it is already assigned or equals a real entity. When several entities
    collide on a candidate, it goes to the alphabetically first and the others retry. Given names are the
    exception: there are few of them, so they are permuted within each script and gender.
    """
    candidate = generate_surrogate(
        key,
        build_given_name_mapping(key, given_names.values()),
        F.col("attempt"),
        F.col("crowding"),
    )
    pending = checkpoint(entities.select("kind", "entity").distinct())
    real_values = pending.filter(F.col("kind") != GIVEN_NAME).toDF("kind", "surrogate")
    assigned = pending.withColumn("surrogate", F.col("entity")).limit(0)
    for collision_level in range(MAX_COLLISION_LEVEL):
        attempts = F.explode(
            F.sequence(F.lit(1), F.lit(ATTEMPTS_PER_LEVEL * collision_level or 1))
        )
        newly_assigned = checkpoint(
            pending.select(
                "*", F.lit(collision_level).alias("crowding"), attempts.alias("attempt")
            )
            .withColumn("surrogate", with_pushdown_barrier(candidate))
            .join(
                real_values.union(assigned.select("kind", "surrogate")),
                ["kind", "surrogate"],
                "left_anti",
            )
            .groupBy("kind", "surrogate")
            .agg(F.min(F.struct("entity", "attempt")).alias("claim"))
            .groupBy("kind", F.col("claim.entity").alias("entity"))
            .agg(F.min_by("surrogate", "claim.attempt").alias("surrogate"))
        )
        assigned = assigned.union(newly_assigned)
        pending = checkpoint(
            pending.join(newly_assigned, ["kind", "entity"], "left_anti")
        )
        if pending.isEmpty():
            return assigned
    raise ValueError(
        f"The format of {pending.first().kind} has too few values to give each entity its own"
    )


def replace_pii(
    docs: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Replace PII with surrogates, returning ``(doc_id, text, n_replaced, replacements)`` for every row.

    ``replacements`` lists ``(kind, surrogate)`` in text order, and no column holds an original value.
    Output is deterministic for a given ``key`` and corpus. Keep the key secret, and note that it appears in
    the query plan; use ``spark.sql.redaction.string.regex`` to redact it from logs.

    Null text stays null, and text without PII is unchanged. IDs may be null or duplicated,
    and other columns are ignored.
    """
    mentions = materialise(find_mentions(docs, given_names), "mentions")
    surrogates = assign_surrogates(mentions, key, given_names)
    surrogates = broadcast_if_small(
        surrogates, F.octet_length(F.concat("kind", "entity", "surrogate"))
    )
    formatted = format_surrogate(F.col("kind"), F.col("mention"), F.col("surrogate"))
    edits = (
        mentions.join(surrogates, ["kind", "entity"])
        .withColumn(
            "edit",
            F.struct(
                "mention_no",
                F.struct("kind", formatted.alias("surrogate")).alias("replacement"),
            ),
        )
        .groupBy(DOC_KEY_COLUMNS)
        .agg(
            F.expr("collect_set(mention) FILTER (WHERE kind LIKE '%name') AS names"),
            F.sort_array(F.collect_set("edit"))["replacement"].alias("replacements"),
        )
    )
    payload_bytes = (
        F.octet_length(F.concat_ws("", "names", "replacements.surrogate"))
        + F.size("replacements") * ROW_BYTES
    )
    rewritten = replace_matches(
        F.col("text"), mention_pattern(F.col("names")), F.col("replacements.surrogate")
    )
    return join_doc_attributes(select_keyed_text(docs), edits, payload_bytes).select(
        "doc_id",
        F.nvl2("replacements", rewritten, "text").alias("text"),
        F.coalesce(F.array_size("replacements"), F.lit(0)).alias("n_replaced"),
        F.coalesce("replacements", F.array()).alias("replacements"),
    )
