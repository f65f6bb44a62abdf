"""Allow or block URLs by pattern rules, using only Spark SQL.

An inverted index keys each rule by the literal token that is rarest among the URLs. Joining on a URL's
tokens gives its candidate rules, and only their regular expressions are evaluated. The cost per URL
is therefore nearly independent of the number of rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.llm.corpus import broadcast_if_small, materialise
from labelflow.llm.expressions import ascii_lower

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"
# Added to every URL as a fallback join key for rules with no literal token.
ANY_TOKEN = ""

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TOKEN = r"[\p{L}\p{N}]+"
# Skip tokens adjacent to a wildcard, since they may be part of a longer token in the URL.
_WHOLE_TOKEN = r"(?<![\p{L}\p{N}*])[\p{L}\p{N}]++(?!\*)"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. Empty if absent."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def _wildcard_to_regex(pattern_col: str, wildcard_regex: str) -> Column:
    return F.replace(
        F.regexp_replace(pattern_col, r"[^\p{L}\p{N}*]", r"\\$0"),
        F.lit("*"),
        F.lit(wildcard_regex),
    )


def compile_rules(rules: DataFrame) -> DataFrame:
    """Compile rules to ``(rule, verdict, regex, tokens)``. A URL that matches a rule contains all its tokens."""
    error_message = F.format_string(
        "Rule %s%s must allow or block, and a path must start with /", "host", "path"
    )
    is_valid = F.col("verdict").isin(ALLOW, BLOCK) & F.col("path").rlike(r"\A(/|\z)")
    rules = rules.select(
        ascii_lower("host").alias("host"), F.expr("nvl(path, '') AS path"), "verdict"
    )
    path_regex = F.when(F.col("path") == "", r"(?:/|\z)").otherwise(
        _wildcard_to_regex("path", ".*")
    )
    prefix_pattern = F.expr("concat(host, if(path = '', '/', path), '*')")
    return (
        rules.filter("host != '' AND verdict IS NOT NULL")
        .distinct()
        .select(
            F.concat("host", "path").alias("rule"),
            F.when(is_valid, F.col("verdict"))
            .otherwise(F.raise_error(error_message))
            .alias("verdict"),
            F.concat(
                F.lit(r"(?s)\A(?:[^/]*\.)?"),
                _wildcard_to_regex("host", "[^/]*"),
                path_regex,
            ).alias("regex"),
            F.regexp_extract_all(prefix_pattern, F.lit(_WHOLE_TOKEN), 0).alias(
                "tokens"
            ),
        )
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each compiled rule by its least frequent ``token`` in ``url_tokens``, preferring the longest on ties."""
    candidates = rules.select(
        "rule",
        "verdict",
        "regex",
        F.explode(F.array_append("tokens", ANY_TOKEN)).alias("token"),
    )
    return (
        candidates.join(url_tokens.groupBy("token").count(), "token", "left")
        .groupBy("rule", "verdict", "regex")
        .agg(F.expr("min_by(token, (nvl(count, 0), -length(token), token)) AS token"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` (null if none) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns, with ``*`` as a wildcard in the first two. A
    rule matches its host and all subdomains by path prefix. The longest matching rule takes precedence,
    then a blocking rule, then the lexicographically last. ``default`` applies when no rule matches.

    A URL that is null or lacks ``://`` has an empty host and path. Rules with no host or verdict are
    ignored, and a null path is treated as empty. All rows and columns are preserved, except that
    existing columns with the four output names are replaced.
    """
    host = url_host(pages[url_col])
    path = url_path(pages[url_col])
    addresses = materialise(
        pages.select(F.concat(host, path).alias("address")).distinct(), "addresses"
    )
    tokens = F.array_union(
        F.regexp_extract_all("address", F.lit(_TOKEN), 0), F.lit([ANY_TOKEN])
    )
    url_tokens = addresses.select("address", F.explode(tokens).alias("token"))
    rule_index = materialise(index_rules(compile_rules(rules), url_tokens), "rules")
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    decisions = materialise(
        url_tokens.join(
            broadcast_if_small(
                rule_index, F.octet_length(F.concat("rule", "regex", "token"))
            ),
            "token",
        )
        .filter(F.regexp_like("address", "regex"))
        .groupBy("address")
        .agg(F.max(precedence).alias("best"))
        .select("address", "best.rule", "best.verdict"),
        "decisions",
    )
    decisions = broadcast_if_small(
        decisions, F.octet_length(F.concat("address", "rule"))
    )
    return pages.join(
        decisions, F.concat(host, path) == decisions["address"], "left"
    ).select(
        pages.drop("host", "path", "rule", "verdict")["*"],
        host.alias("host"),
        path.alias("path"),
        decisions["rule"],
        F.coalesce(decisions["verdict"], F.lit(default)).alias("verdict"),
    )
