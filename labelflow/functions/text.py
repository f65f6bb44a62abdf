"""Column expressions for URL masking, tokenisation, sentence splitting and n-grams.

The patterns use possessive quantifiers, so regex stack usage does not grow with text length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# "$-_" is the range U+0024 to U+005F: digits, capitals and most punctuation.
URL = r"https?://[!$-_a-z]++"
URL_PLACEHOLDER = "urlplaceholder"
# A word with optional single internal hyphens or full stops, or any other non-whitespace character.
TOKEN = r"[\p{L}\p{N}_]++(?:[-.][\p{L}\p{N}_]++)*+|[^ \t\n\r\f]"
# Whitespace after sentence-ending punctuation. Matching the whitespace first avoids a lookbehind at every position.
SENTENCE_GAP = r"[ \t\r\n](?<=[.!?][ \t\r\n])[ \t\r\n]*+"


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def find_urls(text: Column | str) -> Column:
    return F.regexp_extract_all(or_empty(text), F.lit(URL), 0)


def mask_urls(text: Column | str) -> Column:
    return F.regexp_replace(text, URL, URL_PLACEHOLDER)


def word_tokens(text: Column | str) -> Column:
    """Extract word and punctuation tokens without normalising them; null text returns an empty array."""
    return F.regexp_extract_all(or_empty(text), F.lit(TOKEN), 0)


def normal_tokens(text: Column | str) -> Column:
    """Tokenise the lower-cased text, replacing each URL with a placeholder."""
    return word_tokens(mask_urls(F.lower(text)))


def sentences(text: Column | str, boundary_pattern: str = SENTENCE_GAP) -> Column:
    """Split text into non-blank sentences, by default on whitespace after sentence-ending punctuation."""
    return F.filter(
        F.split(or_empty(text), boundary_pattern),
        lambda sentence: sentence.rlike(r"[^ \t\r\n]"),
    )


def _sentence_prefix(sentence: Column) -> Column:
    """Return a prefix containing the first token: up to the first space, or all of it if whitespace may lead."""
    return F.when(sentence >= "!", F.substring_index(sentence, " ", 1)).otherwise(
        sentence
    )


def sentence_first_tokens(text: Column | str) -> Column:
    """Return the first normalised token of each sentence, or null for a sentence with no tokens."""
    first_tokens = F.transform(
        sentences(F.lower(text)),
        lambda sentence: F.regexp_extract(
            mask_urls(_sentence_prefix(sentence)), TOKEN, 0
        ),
    )
    return F.transform(first_tokens, lambda token: F.when(token != "", token))


def ngrams(tokens: Column | str, n: int) -> Column:
    """Return all n-grams of length ``n`` as space-separated strings."""
    n_ngrams = F.greatest(F.size(tokens) - (n - 1), F.lit(0))
    grams = F.slice(tokens, 1, n_ngrams)
    for start in range(2, n + 1):
        grams = F.zip_with(
            grams,
            F.slice(tokens, start, n_ngrams),
            lambda prefix, token: F.concat(prefix, F.lit(" "), token),
        )
    return grams


def terms(tokens: Column | str, max_ngram: int) -> Column:
    """Return the tokens followed by their n-grams of length 2 to ``max_ngram``."""
    return F.concat(tokens, *(ngrams(tokens, n) for n in range(2, max_ngram + 1)))
