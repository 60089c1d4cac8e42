"""Vectorized word splitting and 64-bit word hashing for batches of text.

A word is a run of letters, digits and combining marks. Comparison is case-insensitive.
"""

import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from firstlook.llm.arrays import GOLDEN_GAMMA, lengths_to_bounds, mix64, concat_ranges

# Sized so that the arrays for one batch of text fit in the CPU cache.
BATCH_BYTES = 256 * 1024

# Character classes. Classes >= LETTER are word characters.
SYMBOL, PUNCTUATION, SPACE, NEWLINE, LETTER, CAPITAL, DIGIT = range(7)

# Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about after all also an and are as at be because been but by can could did do does each for
    from had has have he her his how i if in into is it its many more much no not of on or our she
    so than that the their then there these they this to was we were what when where which who why
    will with would you your
    aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für
    hat ich im ist mit nach nicht oder sich sie sind und von war wie wir wird zu zum zur
    au aux avec ce ces dans de du elle en est et il ils je la le les mais ne nous ou par pas plus
    pour que qui sa se son sont sur un une vous
    al como con del el ella este las lo los más para pero por su sus una y
    """.split())

_SENTENCE_PUNCTUATION = ".,;:?'\"()-¿«»‘’“”–—…。、，"


@dataclass
class Words:
    """Character and word arrays for a batch of texts, each terminated by a newline."""

    codes: np.ndarray
    classes: np.ndarray
    char_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


class WordSplitter:
    """Splits texts into words. Reuse one instance per task, as its lookup tables grow on demand."""

    def __init__(self) -> None:
        self._classes = np.empty(0, np.uint8)
        self._letters = np.empty(0, np.uint64)
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def split(self, texts: Iterable[str | None]) -> Words:
        """Split texts into hashed words. Null text produces no words."""
        texts = [text or "" for text in texts]
        code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self._cover(int(code_points.max(initial=0)), len(code_points))
        indices = code_points.astype(np.intp)
        classes = self._classes.take(indices)
        edges = np.flatnonzero(np.diff(classes >= LETTER, prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        # Polynomial hash of each word's characters. Non-word characters contribute zero.
        terms = self._letters.take(indices)
        terms *= self._powers[: len(code_points)]
        hashes = mix64(np.add.reduceat(terms, starts) * self._inverse_powers[starts])
        char_bounds = lengths_to_bounds([len(text) + 1 for text in texts])
        word_bounds = np.searchsorted(starts, char_bounds)
        return Words(
            code_points, classes, char_bounds, starts, ends, hashes, word_bounds
        )

    def _cover(self, max_code_point: int, length: int) -> None:
        if max_code_point >= len(self._classes):
            chars = list(map(chr, range(len(self._classes), max_code_point + 1)))
            classes = np.array(list(map(_classify_char, chars)), np.uint8)
            lowercase = np.array([ord(char.lower()[0]) for char in chars], np.uint64)
            self._classes = np.concatenate([self._classes, classes])
            self._letters = np.concatenate(
                [self._letters, mix64(lowercase) * (classes >= LETTER)]
            )
        if length > len(self._powers):
            size = length + BATCH_BYTES
            self._powers = np.full(size, GOLDEN_GAMMA).cumprod()
            self._inverse_powers = np.full(
                size, pow(int(GOLDEN_GAMMA), -1, 2**64), np.uint64
            ).cumprod()


class Lexicon:
    """A small set of words that supports membership tests by hash."""

    def __init__(self, words: Iterable[str]) -> None:
        self._hashes = np.unique(WordSplitter().split(words).hashes)
        self._is_possible = np.zeros(2**16, bool)
        self._is_possible[self._hashes.astype(np.uint16)] = True

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the word hashes that are in the lexicon."""
        is_match = self._is_possible[hashes.astype(np.uint16)]
        candidates = hashes[is_match]
        lexicon_hashes = self._hashes.take(
            self._hashes.searchsorted(candidates), mode="clip"
        )
        is_match[is_match] = lexicon_hashes == candidates
        return is_match


def window_hashes(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashes, start indices and per-text offsets of each text's ``width``-word n-grams."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    starts = concat_ranges(bounds[:-1], counts)
    rolling_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += hashes[shift : shift + len(rolling_hashes)]
    return mix64(rolling_hashes[starts]), starts, lengths_to_bounds(counts)


def _classify_char(char: str) -> int:
    category = unicodedata.category(char)
    if category[0] in "LM":
        return CAPITAL if category in ("Lu", "Lt") else LETTER
    if category[0] == "N":
        return DIGIT
    if char.isspace():
        return NEWLINE if char == "\n" else SPACE
    return PUNCTUATION if char in _SENTENCE_PUNCTUATION else SYMBOL
