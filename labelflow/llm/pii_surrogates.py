"""SQL expressions that generate keyed surrogates preserving an entity's type, script, gender and format."""

import hmac
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelflow.functions.columns import build_hash_lookup
from labelflow.llm.expressions import let
from labelflow.llm.pii_detection import (
    GIVEN_NAME,
    SECRET,
    SURNAME,
    inflect_surname,
    full_match_pattern,
)
from labelflow.llm.pii_names import SURNAME_PARTS

# Replacement alphabet for each character class. The first matching class is used.
_CHAR_CLASSES = {
    "[0-9]": string.digits,
    "[aeiou]": "aeiou",
    "[a-z]": "bcdfghjklmnpqrstvwxyz",
    "[A-Z]": string.ascii_uppercase,
    r"\p{IsCyrillic}": "абвгдезиклмнопрстуфх",
    r"\p{IsGreek}": "αβγδεζηθικλμνοπρτυφχ",
    r"\p{IsArabic}": "ابتجدرسعفقكلمنهوي",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそたちつてと",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソタチツテト",
    r"\p{IsHan}": "山川田中林森木村石原大小高本松井",
    r"\p{L}": "áäéèíñóöúü",
}
_HEX_CHAR_CLASSES = {"[0-9]": string.digits, "[a-f]": "abcdef", "[A-F]": "ABCDEF"}
# At or above this collision level, email addresses may get longer and IP octets may change width.
_HIGH_COLLISION_LEVEL = 3


def keyed_seed(key: str, *parts: Column) -> Column:
    """Return a digest of ``parts`` that cannot be recomputed without the key."""
    return F.sha2(
        F.concat(F.lit(key), F.sha2(F.concat_ws("\0", F.lit(key), *parts), 256)), 256
    )


def _seeded_randint(seed: Column, position: Column | int, n: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(position)), F.lit(n)).cast("int")


def _seeded_choice(
    seed: Column, position: Column | int, options: Sequence[str]
) -> Column:
    return F.split(F.lit(" ".join(options)), " ")[
        _seeded_randint(seed, position, len(options))
    ]


def _randomise_characters(
    value: Column, seed: Column, char_classes: dict[str, str] = _CHAR_CLASSES
) -> Column:
    """Replace each letter and digit with a seeded choice from its character class, preserving punctuation."""

    def replace_character(character: Column, position: Column) -> Column:
        choices = [
            F.when(character.rlike(pattern), _seeded_choice(seed, position, alphabet))
            for pattern, alphabet in char_classes.items()
        ]
        return F.coalesce(*choices, character)

    return F.array_join(F.transform(F.split(value, ""), replace_character), "")


def _digits(value: Column, seed: Column) -> Column:
    return _randomise_characters(value, seed, {"[0-9]": string.digits})


def _generate_card_number(number: Column, seed: Column) -> Column:
    """Generate a card number with the same length and first digit, and a valid Luhn check digit."""

    def with_check_digit(body: Column) -> Column:
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        digits = F.split(F.reverse(body), "").cast("array<int>")
        weighted = F.transform(
            digits, lambda digit, i: F.when(i % 2 == 0, doubled[digit]).otherwise(digit)
        )
        return F.concat(
            body,
            F.pmod(F.aggregate(weighted, F.lit(0), lambda acc, x: acc - x), F.lit(10)),
        )

    return let(
        F.concat(F.left(number, F.lit(1)), _digits(F.substring(number, 3, 32), seed)),
        with_check_digit,
    )


def _generate_iban(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and layout, and valid check digits."""

    def with_check_digits(account: Column) -> Column:
        country = F.left(iban, F.lit(2))
        values = F.transform(
            F.split(F.concat(account, country, F.lit("00")), ""),
            lambda char: F.conv(char, 36, 10),
        )
        remainder = F.aggregate(
            values, F.lit(0), lambda acc, x: F.concat(acc, x).cast("int") % 97
        )
        return F.format_string("%s%02d%s", country, 98 - remainder, account)

    char_classes = {"[0-9]": string.digits, "[A-Z]": string.ascii_uppercase}
    return let(
        _randomise_characters(F.substring(iban, 5, 32), seed, char_classes),
        with_check_digits,
    )


def _generate_ipv4(address: Column, seed: Column, collision_level: Column) -> Column:
    """Generate a valid IPv4 address, preserving each octet's width below ``_HIGH_COLLISION_LEVEL``."""

    def generate_octet(original: Column, position: Column) -> Column:
        width = F.when(
            collision_level < _HIGH_COLLISION_LEVEL, F.length(original)
        ).otherwise(0)
        return F.lit([0, 0, 10, 100])[width] + _seeded_randint(
            seed, position, F.lit([256, 10, 90, 156])[width]
        )

    return F.array_join(F.transform(F.split(address, r"\."), generate_octet), ".")


def _generate_email(
    address: Column, seed: Column, collision_level: Column, key: str
) -> Column:
    """Generate an email address with the same format and TLD. Each domain maps to one surrogate domain."""
    local_part, domain, tld = (
        F.regexp_extract(address, r"(.*)@(.*)(\..*)", group) for group in (1, 2, 3)
    )
    local_part = F.concat(
        local_part,
        F.repeat(
            F.lit("0"),
            F.greatest(collision_level - _HIGH_COLLISION_LEVEL + 1, F.lit(0)),
        ),
    )
    parts = F.zip_with(
        F.array(local_part, domain),
        F.array(seed, keyed_seed(key, domain)),
        lambda part, part_seed: _randomise_characters(part, part_seed),
    )
    return F.concat(F.array_join(parts, "@"), tld)


def _generate_surname(name: Column, seed: Column, n_syllables: Column) -> Column:
    def build_surname(script: str) -> Column:
        parts = SURNAME_PARTS[script]
        syllables = [
            vowel + consonant
            for vowel in parts["vowels"]
            for consonant in parts["consonants"]
        ]
        middle = F.transform(
            F.array_repeat(F.lit(0), n_syllables),
            lambda _, i: _seeded_choice(seed, i, syllables),
        )
        return F.concat_ws(
            "",
            _seeded_choice(seed, -1, parts["beginnings"]),
            middle,
            _seeded_choice(seed, -2, parts["endings"]),
        )

    by_script = [
        F.when(name.rlike(rf"\p{{Is{script}}}"), build_surname(script))
        for script in ("cyrillic", "greek")
    ]
    return F.coalesce(*by_script, build_surname("latin"))


def build_given_name_mapping(
    key: str, groups: Iterable[Sequence[str]]
) -> dict[str, str]:
    """Build a one-to-one mapping from each name to the next in its group, cycling in HMAC order."""
    mapping = {}
    for group in groups:
        ordered = sorted(
            set(group) - mapping.keys(),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        if len(ordered) < 2:
            raise ValueError(
                "Each script and gender needs at least two given names of its own"
            )
        mapping.update(zip(ordered, ordered[1:] + ordered[:1], strict=True))
    return mapping


def generate_surrogate(
    key: str,
    given_name_mapping: dict[str, str],
    attempt: Column,
    collision_level: Column,
) -> Column:
    """Generate a surrogate for the row's ``kind`` and ``entity``.

    A higher ``collision_level`` widens the candidate space for surnames, emails and IP addresses.
    """
    kind, entity = F.col("kind"), F.col("entity")

    def generate_from_seed(seed: Column) -> Column:
        return (
            F.when(
                kind == GIVEN_NAME,
                build_hash_lookup(given_name_mapping, "string")(entity),
            )
            .when(kind == SURNAME, _generate_surname(entity, seed, collision_level))
            .when(kind == "email", _generate_email(entity, seed, collision_level, key))
            .when(kind == "card", _generate_card_number(entity, seed))
            .when(kind == "iban", _generate_iban(entity, seed))
            .when(kind == "ipv4", _generate_ipv4(entity, seed, collision_level))
            .when(
                (kind == SECRET) & ~entity.rlike(full_match_pattern(r"\p{XDigit}+")),
                _randomise_characters(entity, seed),
            )
            .otherwise(_randomise_characters(entity, seed, _HEX_CHAR_CLASSES))
        )

    return let(
        keyed_seed(key, kind, entity, collision_level, attempt), generate_from_seed
    )


def replace_matches(text: Column, pattern: Column, replacements: Column) -> Column:
    """Replace each match of ``pattern`` in ``text`` with the corresponding element of ``replacements``."""
    return F.array_join(
        F.zip_with(
            F.split(text, pattern),
            replacements,
            lambda segment, replacement: F.concat_ws("", segment, replacement),
        ),
        "",
    )


def format_surrogate(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Format a surrogate to match the mention's separators, country code, case or gender."""
    alnum_pattern = F.lit("[0-9A-Z]")
    mention_alnum = F.regexp_replace(mention, "[^0-9A-Z]", "")
    replacement_chars = F.split(
        F.concat(
            F.left(mention_alnum, F.length(mention_alnum) - F.length(surrogate)),
            surrogate,
        ),
        "",
    )
    is_feminine = inflect_surname(mention, feminine=False) != mention
    return (
        F.when(
            kind.isin("card", "ssn", "phone", "iban"),
            replace_matches(mention, alnum_pattern, replacement_chars),
        )
        .when((kind == "email") & (mention == F.upper(mention)), F.upper(surrogate))
        .when(
            (kind == SURNAME) & is_feminine, inflect_surname(surrogate, feminine=True)
        )
        .otherwise(surrogate)
    )
