"""Synthetic text and edge-case rows for testing text operators."""

import random

SYLLABLES = "ka lo mi ne ru sa te vo bi du fe go".split()
FUNCTION_WORDS = "the of and to in is that with".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic sentences that mix synthetic words with common function words."""
    rng = random.Random(seed)
    words = []
    for index in range(n_words):
        is_function_word = rng.random() < 0.3
        word = (
            rng.choice(FUNCTION_WORDS)
            if is_function_word
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        words.append(
            word.title() if index % 12 == 0 else word + "." * (index % 12 == 11)
        )
    return " ".join(words)


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t "),
    (904, "!!! ???"),
    (905, "Ünï é \U0001f3e0 İ ß <|endoftext|> it's 12,5"),
    (906, generate_text(906, 30_000)),
    (907, "the same row twice"),
    (907, "the same row twice"),
    (None, "a row without an id"),
]
