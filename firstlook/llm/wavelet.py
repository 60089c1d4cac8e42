"""Wavelet matrix: a sequence of IDs stored as bit planes that can be queried without decoding.

Follows "The wavelet matrix" (Information Systems 47, 2015). Plane 0 holds the most significant bit
of every ID. Each subsequent plane holds the next bit, after a stable partition that moves IDs with
a zero in the previous plane to the front.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from firstlook.llm.arrays import lengths_to_bounds

# 64-bit words per block. The rank directory stores one count per block, a 12.5% space overhead.
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS

_SELECT_BATCH_SIZE = 8192

# Move IDs in batches so that their indices fit in the CPU cache.
_MOVE_BATCH_SIZE = 32768


class BitPlane:
    """A bit vector with rank in constant time and select by binary search."""

    def __init__(self, packed: np.ndarray, length: int) -> None:
        self.packed = packed
        self.length = length
        self._blocks = packed.view("<u8").reshape(-1, _BLOCK_WORDS)
        self._ones_before = lengths_to_bounds(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )
        self.zeros = length - int(self._ones_before[-1])

    @staticmethod
    def size_in_bytes(length: int) -> int:
        """Return the packed size, padded to whole blocks that cover one position past the end."""
        return (length // _BLOCK_BITS + 1) * _BLOCK_BITS // 8

    @classmethod
    def from_bits(cls, bits: np.ndarray) -> "BitPlane":
        """Pack a boolean array into a bit plane."""
        packed = np.packbits(bits, bitorder="little")
        return cls(
            np.pad(packed, (0, cls.size_in_bytes(len(bits)) - len(packed))), len(bits)
        )

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        return np.unpackbits(self.packed, count=self.length, bitorder="little").view(
            bool
        )

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (self.packed[positions >> 3] >> (positions & 7)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_lengths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        )
        prefixes = self._blocks[block] << (64 - prefix_lengths).astype(np.uint64)
        return self._ones_before[block] + np.bitwise_count(prefixes).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th ``bit`` for each zero-based n in ``ranks``."""
        directory = self._ones_before if bit else self._zeros_before
        block = np.searchsorted(directory, ranks, side="right") - 1
        bits = np.unpackbits(
            self._blocks[block].view(np.uint8), axis=1, bitorder="little"
        )
        exceeds_rank = (
            np.cumsum(bits == bit, axis=1, dtype=np.int16)
            > (ranks - directory[block])[:, None]
        )
        return block * _BLOCK_BITS + exceeds_rank.argmax(axis=1)

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return np.arange(len(self._ones_before)) * _BLOCK_BITS - self._ones_before


class WaveletMatrix:
    """Supports access, count and occurrence queries with one rank or select per plane."""

    def __init__(self, planes: list[BitPlane]) -> None:
        self.planes = planes

    def __len__(self) -> int:
        return self.planes[0].length

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from non-negative IDs, with one plane per bit of the largest ID."""
        max_id = int(ids.max(initial=1))
        values = ids.astype(np.min_scalar_type(max_id))
        planes, buffer = [], np.empty_like(values)
        for shift in reversed(range(max_id.bit_length())):
            bits = (values & (1 << shift)) != 0
            planes.append(BitPlane.from_bits(bits))
            for batch, indices, target in _iter_partition_moves(bits, planes[-1].zeros):
                values[batch].take(indices, out=buffer[target], mode="clip")
            values, buffer = buffer, values
        return cls(planes)

    def decode(self) -> np.ndarray:
        """Reconstruct the ID sequence by inverting the partitions, starting at the last plane."""
        values = np.zeros(len(self), np.min_scalar_type(2 ** len(self.planes) - 1))
        buffer = np.empty_like(values)
        for shift, plane in enumerate(reversed(self.planes)):
            values[plane.zeros :] |= 1 << shift
            for batch, indices, source in _iter_partition_moves(
                plane.bits(), plane.zeros
            ):
                buffer[batch][indices] = values[source]
            values, buffer = buffer, values
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the IDs at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            ids = 2 * ids + bits
            positions = plane.descend(positions, bits)
        return ids

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each position."""
        final_positions = self._follow(token, np.append(positions, 0))
        return final_positions[:-1] - final_positions[-1]

    def count(self, token: int) -> int:
        """Count all occurrences of ``token``."""
        return int(self.rank(token, np.array([len(self)]))[0])

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of ``token`` in ascending order."""
        matches = np.arange(*self._follow(token, np.array([0, len(self)])))
        for start in range(0, len(matches), _SELECT_BATCH_SIZE):
            positions = matches[start : start + _SELECT_BATCH_SIZE]
            for shift, plane in enumerate(reversed(self.planes)):
                bit = (token >> shift) & 1
                positions[:] = plane.select(bit, positions - bit * plane.zeros)
        return matches

    def _follow(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Map positions via ``token``'s bits to the final order, where equal IDs are contiguous."""
        if not 0 <= token < 2 ** len(self.planes):
            return np.zeros_like(positions)
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            positions = plane.descend(positions, (token >> shift) & 1)
        return positions


def _iter_partition_moves(
    bits: np.ndarray, n_zeros: int
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield stable partition moves as (batch slice, indices within the batch, target slice)."""
    write_offsets = [0, n_zeros]
    for start in range(0, len(bits), _MOVE_BATCH_SIZE):
        batch = slice(start, start + _MOVE_BATCH_SIZE)
        for bit, mask in enumerate([~bits[batch], bits[batch]]):
            [indices] = mask.nonzero()
            yield batch, indices, slice(
                write_offsets[bit], write_offsets[bit] + len(indices)
            )
            write_offsets[bit] += len(indices)
