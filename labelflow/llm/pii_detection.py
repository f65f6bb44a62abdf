"""Detect PII in text and normalise each mention to a canonical entity."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelflow.llm.expressions import let
from labelflow.llm.pii_names import GENDERED_ENDINGS, HONORIFICS

GIVEN_NAME = "given_name"
SURNAME = "surname"
SECRET = "secret"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
# Identifier regexes, in order of precedence.
PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "card": r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "ipv4": rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d{1,3}(?:[ .-]?\d){7,12}",
    "iban": r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
}
# A secret is a long value assigned to a credential-like name, or a key with a well-known prefix.
_SECRET = (
    r"(?=[\w+/-]{16})(?<=(?i:token|secret|password|key)[\"']? ?[=:] ?[\"']?)[\w+/-]++"
    r"|AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}"
)
_BEFORE = r"(?<![\p{L}\p{N}])"
_AFTER = r"(?![\p{L}\p{N}])"
_NAME = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,40}+(?:-\p{Lu}\p{Ll}{1,40}+)?"
_CAPITALISED_PAIR = rf"(?=\p{{Lu}}){_BEFORE}(?=((?:(?:{'|'.join(HONORIFICS)})\.|{_NAME}) {_NAME}){_AFTER})"


def full_match_pattern(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"


def extract_person_names(text: Column, given_names: Sequence[str]) -> Column:
    """Extract person name tokens: known given names and the capitalised words that follow them.

    A capitalised word after an honorific also counts. A given name alone, or followed by itself, does not.
    """
    pairs = F.transform(
        F.regexp_extract_all(text, F.lit(_CAPITALISED_PAIR), 1),
        lambda pair: F.split(pair, r"\.? "),
    )
    name_pairs = F.filter(
        pairs,
        lambda pair: pair[0].isin([*given_names, *HONORIFICS]) & (pair[0] != pair[1]),
    )
    return F.array_except(F.flatten(name_pairs), F.lit(HONORIFICS))


def mention_pattern(names: Column) -> Column:
    """Build a per-document regex that matches all identifiers and every occurrence of ``names``."""
    longest_first = F.reverse(F.sort_array(names))
    identifiers = "|".join([*PATTERNS.values(), _SECRET])
    return F.concat(
        F.lit(f"{_BEFORE}(?:"),
        F.concat_ws("|", F.lit(identifiers), longest_first),
        F.lit(f"){_AFTER}"),
    )


def classify_mention(
    mention: Column, names: Column, given_names: Sequence[str]
) -> Column:
    name_kind = F.when(mention.isin(list(given_names)), GIVEN_NAME).otherwise(SURNAME)
    identifier_kinds = [
        F.when(mention.rlike(full_match_pattern(pattern)), kind)
        for kind, pattern in PATTERNS.items()
    ]
    return F.coalesce(
        *identifier_kinds,
        F.when(F.array_contains(names, mention), name_kind),
        F.lit(SECRET),
    )


def inflect_surname(surname: Column, feminine: bool) -> Column:
    """Convert a surname to its feminine or masculine form if it has a gendered ending."""
    suffix_rules = [
        endings if feminine else endings[::-1] for endings in GENDERED_ENDINGS
    ]
    return let(
        surname,
        lambda name: F.coalesce(
            *(
                F.when(name.endswith(old), F.regexp_replace(name, rf"{old}\z", new))
                for old, new in suffix_rules
            ),
            name,
        ),
    )


def normalise_mention(kind: Column, mention: Column) -> Column:
    """Return a mention's canonical entity, normalising case, separators, country code or gendered ending."""
    return (
        F.when(kind == "email", F.lower(mention))
        .when(kind.isin("card", "ssn", "iban"), F.regexp_replace(mention, "[ -]", ""))
        .when(
            kind == "phone",
            F.right(F.regexp_replace(mention, r"\A\+\d{1,3}[ .(-]|\D", ""), F.lit(10)),
        )
        .when(kind == SURNAME, inflect_surname(mention, feminine=False))
        .otherwise(mention)
    )
