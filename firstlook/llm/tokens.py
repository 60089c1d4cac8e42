"""Tokenize text using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from firstlook.llm.arrays import (
    ListBuffer,
    to_binary,
    lengths_to_bounds,
    from_binary,
    split_batches,
    take_lists,
)
from firstlook.llm.tables import select_id_and_text, limit_arrow_batch_size

# Token IDs are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

BATCH_BYTES = 2 * 1024 * 1024

# Capacity of each worker's word-to-token-IDs cache, at no more than 60 bytes per word.
REMEMBERED_WORDS = 1_400_000

_WORDS_PER_CALL = 200

# Punctuation that is tokenized separately from the preceding letter.
_PUNCTUATION = '!"#$%&()*+,-.:;=?@'

# Split pattern used by tokenizers that add an end-of-word suffix and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Preprocessing that never crosses whitespace boundaries and splits letters from punctuation.
_WORD_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    If the tokenizer encodes words independently, each distinct word is encoded only once.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = _encodes_words_independently(config)
        supports_fast_path = self._by_word and not _has_added_word_tokens(config)
        self._ignores_case = supports_fast_path and {
            "type": "Lowercase"
        } in _get_normalizers(config)
        self._ends_word = _build_word_end_mask(config) if supports_fast_path else None
        self._unnormalised = Tokenizer(self._tokenizer.model)
        self._unnormalised.pre_tokenizer = self._tokenizer.pre_tokenizer
        self._memory = _WordCache(REMEMBERED_WORDS)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs and per-text offsets, appending ``end_id`` to each text if set."""
        texts = texts.cast(pa.string()).fill_null("")
        ids, bounds = (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )
        if end_id is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids,
                TOKEN_ID_DTYPE,
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(
            [np.empty(0, TOKEN_ID_DTYPE), *encoded]
        ), lengths_to_bounds(list(map(len, encoded)))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        def encode(words: pa.Array) -> pa.ListArray:
            return _encode_distinct_words(
                _detach_punctuation(self._lowered(words)), self._look_up
            )

        ids = _encode_distinct_words(texts, encode)
        return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    def _lowered(self, words: pa.Array) -> pa.Array:
        """Lowercase ASCII words for uncased tokenizers so case variants share a cache entry."""
        if not self._ignores_case:
            return words
        is_ascii_alpha = pc.ascii_is_alpha(pc.ascii_rtrim(words, _PUNCTUATION))
        return pc.if_else(is_ascii_alpha, pc.ascii_lower(words), words)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        is_cached, cached_ids = self._memory.recall(words)
        new_words = words.filter(~is_cached)
        is_lower_alpha = _is_lowercase_alpha(new_words).to_numpy(zero_copy_only=False)
        new_ids = _interleave(
            is_lower_alpha,
            _encode_in_batches(self._encode_letters, new_words.filter(is_lower_alpha)),
            _encode_in_batches(self._encode_words, new_words.filter(~is_lower_alpha)),
        )
        self._memory.remember(new_words, new_ids)
        return _interleave(is_cached, cached_ids, new_ids)

    def _encode_letters(self, words: list[str]) -> pa.ListArray:
        """Encode lowercase alphabetic words, skipping normalization and offsets where possible.

        The IDs are split on end-of-word tokens. Every word produces at least one, so if there are
        as many end-of-word tokens as words, each word has exactly one.
        """
        text = " ".join(words)
        if self._ends_word is not None and unicodedata.is_normalized("NFC", text):
            [encoding] = self._unnormalised.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
            bounds = np.flatnonzero(np.append(True, self._ends_word[ids]))
            if len(bounds) == len(words) + 1:
                return pa.ListArray.from_arrays(bounds.astype(np.int32), ids)
        return self._encode_words(words)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words as one string for speed, unless NFC normalization could shift offsets."""
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        joined = " ".join(words)
        if unicodedata.is_normalized("NFC", joined):
            encoding = encode(joined)
            starts = lengths_to_bounds(np.fromiter(map(len, words), np.int64) + 1)
            bounds = np.fromiter(
                map(itemgetter(0), encoding.offsets), int
            ).searchsorted(starts)
        else:
            encoding = encode(words, is_pretokenized=True)
            bounds = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(
            bounds.astype(np.int32), np.array(encoding.ids, TOKEN_ID_DTYPE)
        )


class _WordCache:
    """Fixed-size, direct-mapped cache from words to token IDs.

    There is no eviction, since frequent words are among the first seen. A word hashes to one slot,
    which holds an entry index. Entry 0 is the empty word and has no token IDs.
    """

    def __init__(self, capacity: int) -> None:
        self._slots = np.zeros(4 * capacity, np.int32)
        self._words = ListBuffer(capacity, 16 * capacity, np.uint8)
        self._ids = ListBuffer(capacity, 5 * capacity, TOKEN_ID_DTYPE)

    def recall(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of cache hits and the token IDs for those hits."""
        entries = self._slots[self._slots_of(words)]
        cached_bytes = self._words.take(entries)
        cached_words = to_binary(
            cached_bytes.values.to_numpy(), cached_bytes.offsets.to_numpy()
        )
        is_cached = pc.equal(cached_words, words.cast(pa.binary())).to_numpy(
            zero_copy_only=False
        )
        return is_cached, self._ids.take(entries[is_cached])

    def remember(self, words: pa.Array, ids: pa.ListArray) -> None:
        """Cache the words that hash to free slots, provided they all fit in the buffers."""
        slots = self._slots_of(words)
        is_free = self._slots[slots] == 0
        words = words.filter(is_free)
        ids = ids.filter(is_free)
        utf8_bytes, bounds = from_binary(words, np.uint8)
        word_bytes = pa.ListArray.from_arrays(bounds, utf8_bytes)
        if self._words.has_room(word_bytes) and self._ids.has_room(ids):
            self._slots[slots[is_free]] = self._words.extend(word_bytes)
            self._ids.extend(ids)

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        hashes = map(hash, words.to_numpy(zero_copy_only=False))
        return np.fromiter(hashes, np.int64, len(words)) % len(self._slots)


class SharedTokenizer:
    """A tokenizer file of a few megabytes, read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )

    def encoder(self) -> Encoder:
        """Return this worker's encoder, cached in the broadcast value for reuse across tasks."""
        value = self._shared.value
        if "encoder" not in value:
            value["encoder"] = Encoder(value["definition"])
        return value["encoder"]


def encode_documents(
    documents: DataFrame, tokenizer: str, end_id: int | None = None
) -> DataFrame:
    """Tokenize each row of ``documents``, returning ``doc_id``, ``n_tokens`` and binary ``ids``.

    ``tokenizer`` is the path of a tokenizer file. Null text is treated as an empty string.
    """
    encode = partial(
        encode_batches, SharedTokenizer(documents.sparkSession, tokenizer), end_id
    )
    texts_df = limit_arrow_batch_size(select_id_and_text(documents))
    return texts_df.mapInArrow(encode, "doc_id bigint, n_tokens bigint, ids binary")


def encode_batches(
    tokenizer: SharedTokenizer, end_id: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize one partition's Arrow batches for :func:`encode_documents`."""
    for batch in split_batches(batches, BATCH_BYTES):
        ids, bounds = tokenizer.encoder().encode(batch["text"], end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(bounds),
                "ids": to_binary(ids, bounds),
            }
        )


def _encode_distinct_words(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the token IDs of each text, deduplicating words before passing them to ``encode``."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values.dictionary_encode()
    ids = take_lists(encode(words.dictionary), words.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(word_lists.offsets), ids.values)


def _encode_in_batches(
    encode: Callable[[list[str]], pa.ListArray], words: pa.Array
) -> pa.ListArray:
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    encoded = [
        encode(word_list[start : start + _WORDS_PER_CALL])
        for start in range(0, len(word_list), _WORDS_PER_CALL)
    ]
    return pa.chunked_array(
        encoded, pa.list_(pa.from_numpy_dtype(TOKEN_ID_DTYPE))
    ).combine_chunks()


def _interleave(
    is_first: np.ndarray, first: pa.ListArray, second: pa.ListArray
) -> pa.ListArray:
    """Merge two list arrays split by the ``is_first`` mask back into their original order."""
    indices = (
        np.where(is_first, is_first.cumsum(), len(first) + (~is_first).cumsum()) - 1
    )
    return take_lists(pa.concat_arrays([first, second]), indices)


def _detach_punctuation(words: pa.Array) -> pa.Array:
    """Turn "word?!" into "word ?!" to avoid encoding and caching every punctuated variant."""
    stripped = pc.ascii_rtrim(words, _PUNCTUATION)
    utf8_bytes, bounds = from_binary(words, np.uint8)
    split_offsets = bounds[:-1] + pc.binary_length(stripped).to_numpy()
    should_split = split_offsets < bounds[1:]
    last_chars = pc.utf8_slice_codeunits(stripped.filter(should_split), -1)
    # Lowercasing a non-ASCII capital can emit a combining mark, which groups with the punctuation.
    is_safe_boundary = pc.or_(
        pc.ascii_is_alpha(last_chars), _is_lowercase_alpha(last_chars)
    )
    should_split[should_split] = is_safe_boundary.to_numpy(zero_copy_only=False)
    spaced_bytes = np.insert(utf8_bytes, split_offsets[should_split], ord(" "))
    return to_binary(spaced_bytes, bounds + lengths_to_bounds(should_split)).view(
        pa.string()
    )


def _is_lowercase_alpha(words: pa.Array) -> pa.Array:
    return pc.and_(pc.utf8_is_alpha(words), pc.utf8_is_lower(words))


def _encodes_words_independently(definition: dict) -> bool:
    """Return whether text can be split on whitespace and encoded per word with the same result."""
    pre_tokenizers = _get_pre_tokenizers(definition)
    other_steps = _get_normalizers(definition) + pre_tokenizers[1:]
    added_chars = "".join(token["content"] for token in definition["added_tokens"])
    return (
        bool(pre_tokenizers)
        and pre_tokenizers[0] in _WORD_PRE_TOKENIZERS
        and all(step in _WORD_NORMALIZERS for step in other_steps)
        and not any(char.isspace() or char in _PUNCTUATION for char in added_chars)
    )


def _has_added_word_tokens(definition: dict) -> bool:
    """Return whether an added token could match within a run of letters."""
    return any(token["content"].isalpha() for token in definition["added_tokens"])


def _build_word_end_mask(definition: dict) -> np.ndarray | None:
    """Return a mask of end-of-word token IDs, or None if an alphabetic word may not end in one."""
    model = definition["model"]
    pre_tokenizers = _get_pre_tokenizers(definition)
    suffix = model.get("end_of_word_suffix")
    vocab = model["vocab"]
    if not (
        suffix
        and pre_tokenizers[-1]["type"] == "ByteLevel"
        and all(byte + suffix in vocab for byte in ByteLevel.alphabet())
    ):
        return None
    mask = np.zeros(max(vocab.values()) + 1, bool)
    mask[[token_id for token, token_id in vocab.items() if token.endswith(suffix)]] = (
        True
    )
    return mask


def _get_normalizers(definition: dict) -> list[dict]:
    stage = definition["normalizer"]
    return stage.get("normalizers", [stage]) if stage else []


def _get_pre_tokenizers(definition: dict) -> list[dict]:
    stage = definition["pre_tokenizer"]
    return stage.get("pretokenizers", [stage]) if stage else []
