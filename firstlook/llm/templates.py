"""Convert texts to templates by replacing numbers, names and units with typed slots.

"Ana walks 12.5 km" and "Bo Lee walks three miles" both become ``NAME walks NUMBER UNIT``. Each slot
keeps a hash of its original value, so that a match can be checked for consistency afterwards.
"""

from dataclasses import dataclass

import numpy as np

from firstlook.llm.words import CAPITAL, DIGIT, STOP_WORDS, Lexicon, Words

# Token types. A slot's type is also used as its hash.
FIXED, NUMBER, NAME, UNIT = range(4)

# English words for numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half
""".split()

# Units of length, mass, volume, time, currency, etc. Each also matches with a plural "s".
UNIT_WORDS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch
    inches ft foot feet yard mile mph kph mg g kg gram kilogram ton tonne oz ounce lb pound ml l
    milliliter millilitre liter litre cup pint quart gallon sec second min minute h hr hour day week
    month year cent dollar euro yen peso rupee usd eur percent degree watt volt byte kb mb gb
""".split()

# Separators that join adjacent words into a single number or name.
_SEPARATORS_BY_TYPE = {NUMBER: ".,:/- ", NAME: "-' "}


@dataclass
class Tokens:
    """Tokens for a batch of texts, each with a match hash, a type and its original words' hash."""

    hashes: np.ndarray
    types: np.ndarray
    fillers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def verbatim(cls, words: Words) -> "Tokens":
        """Build one literal token per word. These also match copies that differ only in case."""
        return cls(
            words.hashes,
            np.zeros(len(words.hashes), np.int8),
            words.hashes,
            words.bounds,
        )


class Canonicaliser:
    """Detects slots. Names are capitalised non-stop words, and units must follow a number."""

    def __init__(self) -> None:
        self._stop_words = Lexicon(STOP_WORDS)
        self._numbers = Lexicon(NUMBER_WORDS)
        self._units = Lexicon(
            unit + suffix for unit in UNIT_WORDS for suffix in ("", "s")
        )

    def template(self, words: Words) -> Tokens:
        """Replace each number, name and unit with a single slot, even if it spans several words."""
        first_char_classes = words.classes[words.starts]
        is_text_start = np.zeros(len(first_char_classes) + 1, bool)
        is_text_start[words.bounds] = True
        types = np.zeros(len(first_char_classes), np.int8)
        capitalised = np.flatnonzero(first_char_classes == CAPITAL)
        types[capitalised[~self._stop_words.contains(words.hashes[capitalised])]] = NAME
        number_indices = np.flatnonzero(
            (first_char_classes == DIGIT) | self._numbers.contains(words.hashes)
        )
        unit_candidates = number_indices[~is_text_start[number_indices + 1]] + 1
        types[unit_candidates[self._units.contains(words.hashes[unit_candidates])]] = (
            UNIT
        )
        types[number_indices] = NUMBER

        is_continuation = np.zeros(len(types), bool)
        for slot_type, separators in _SEPARATORS_BY_TYPE.items():
            candidates = (
                np.flatnonzero((types[1:] == slot_type) & (types[:-1] == slot_type)) + 1
            )
            previous_ends = words.ends[candidates - 1]
            has_separator = np.isin(
                words.codes[previous_ends], list(map(ord, separators))
            )
            is_continuation[candidates] = has_separator & (
                words.starts[candidates] == previous_ends + 1
            )
        token_starts = np.flatnonzero(~is_continuation)
        types = types[token_starts]
        fillers = np.add.reduceat(words.hashes, token_starts)
        hashes = np.where(types == FIXED, fillers, types.astype(np.uint64))
        return Tokens(hashes, types, fillers, token_starts.searchsorted(words.bounds))
