"""English sentence splitting, Penn Treebank-style tokenisation and noun suffix rules."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelflow.functions import text

# Abbreviations whose trailing full stop is part of the token, not a sentence boundary.
ABBREVIATIONS = "dr mr mrs ms st e.g i.e a.m p.m".split()
UNKNOWN_TAG = "X"

# Maps each plural suffix to its candidate singular suffix.
NOUN_SUFFIX_RULES = {
    "s": "",
    "ses": "s",
    "xes": "x",
    "zes": "z",
    "ches": "ch",
    "shes": "sh",
    "ies": "y",
    "ves": "f",
    "men": "man",
}

# Exceptions to the suffix rules: irregular plurals, and singulars that look like plurals.
IRREGULAR_NOUNS = {
    "children": "child",
    "clothes": "clothes",
    "crises": "crisis",
    "feet": "foot",
    "geese": "goose",
    "knives": "knife",
    "lice": "louse",
    "lives": "life",
    "men": "man",
    "mice": "mouse",
    "news": "news",
    "oxen": "ox",
    "teeth": "tooth",
    "wives": "wife",
    "women": "woman",
}

# Verbs that commonly start requests and instructions.
COMMON_VERBS = (
    "ask avoid be boil bring call check come contact donate evacuate find follow get give go help "
    "join keep leave let listen look make move need pray prepare provide remain save see seek "
    "send share stay stop take tell thank try use visit wait want watch"
).split()

_WORD_CHAR = r"[\p{L}\p{N}_]"
_CLITIC = rf"(?=[n'])(?<={_WORD_CHAR})(?:n't|'(?:s|m|d|ll|re|ve))(?!{_WORD_CHAR})"
_ABBREVIATION = rf"(?:{'|'.join(map(re.escape, ABBREVIATIONS))})\."
# "n" is the only letter that can start a clitic, so the rest of a-z skip the lookahead.
_WORD_SEGMENT = rf"(?:[a-mo-z]++|(?!{_CLITIC}){_WORD_CHAR})++"
# Fast path for most words: no other rule applies to letters followed by a space.
_PLAIN_WORD = "[a-z]++(?= )"
# An opening quote is matched together with the space inserted before it.
_OPENING_QUOTE = ' "'

TOKEN = "|".join(
    [
        _PLAIN_WORD,
        _OPENING_QUOTE,
        r"\.\.\.",
        _CLITIC,
        rf"{_ABBREVIATION}(?!{_WORD_CHAR})",
        rf"{_WORD_SEGMENT}(?:(?:[-.]|(?<=[0-9])[,:](?=[0-9])){_WORD_SEGMENT})*+",
        r"[^ \t\n\r\f]",
    ]
)


def tokens(sentence: Column | str) -> Column:
    """Return lower-case tokens with contractions split (``ca``, ``n't``) and double quotes normalised.

    Opening quotes become two backticks and closing quotes two apostrophes. Numbers, times, ellipses and
    abbreviations remain single tokens, and each URL is replaced with a placeholder.
    """
    masked = text.mask_urls(F.lower(text.or_empty(sentence)))
    raw_tokens = F.regexp_extract_all(
        F.regexp_replace(masked, r'"(?<![^\s(]")', _OPENING_QUOTE), F.lit(TOKEN), 0
    )
    return F.transform(
        raw_tokens,
        lambda token: F.when(token == _OPENING_QUOTE, "``")
        .when(token == '"', "''")
        .otherwise(token),
    )


def tokenise_sentences(message: Column | str) -> Column:
    """Return the ``tokens`` of each sentence. A sentence ending in an abbreviation is merged with the next."""
    lines = F.transform(
        text.sentences(message),
        lambda sentence: F.concat_ws(" ", F.lit(""), tokens(sentence), F.lit("\n")),
    )
    merged = F.regexp_replace(
        F.array_join(lines, ""), rf"( {_ABBREVIATION}) \n(?!\z)", "$1"
    )
    return F.transform(
        F.array_remove(F.split(merged, "\n"), ""),
        lambda line: F.array_remove(F.split(line, " "), ""),
    )


def plural_candidates(noun: Column) -> Column:
    """Return the candidate plurals that a single suffix rule would reduce to ``noun``."""
    candidates = [
        F.when(
            noun.endswith(singular),
            F.concat(F.left(noun, F.length(noun) - len(singular)), F.lit(plural)),
        )
        for plural, singular in NOUN_SUFFIX_RULES.items()
    ]
    return F.array_compact(F.array(*candidates))
