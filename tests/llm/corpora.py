"""Synthetic text data for tests."""

import random


def generate_text(seed, n_words):
    rng = random.Random(seed)
    syllables = "ka ti mo ré su an el ör pi ne".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
    return " ".join(words)


def edge_case_rows():
    """Return rows covering nulls, blanks, a duplicated long text, a duplicate row and an ID shared by two texts."""
    long_text = generate_text("long", 25_000)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (9004, long_text),
        (9005, long_text),
        (9006, generate_text("twice", 30)),
        (9006, generate_text("twice", 30)),
        (9007, generate_text("one", 30)),
        (9007, generate_text("other", 30)),
        (None, generate_text("one", 30)),
        (None, generate_text("nameless", 30)),
        (-(1 << 62), "naïve 🙂 \x00 日本語 \u00a0 ÄÖ"),
        (1 << 62, "a" * 3000),
    ]
