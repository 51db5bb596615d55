"""Tokenise and hash the words in a batch of texts using vectorised operations on their bytes."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Translation tables that map word bytes to 1 and separators to 0. Non-ASCII bytes count as letters.
NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

PADDING_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64
)
_HASH_BASE = 0x9E3779B97F4A7C15


def to_utf8_bytes(column: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


@dataclass(frozen=True)
class WordSpans:
    """Byte range and 64-bit hash of each word. Text i contains words ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


class TextBuffer:
    """Newline-terminated texts concatenated into one buffer, padded with newlines at both ends."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.joined = b"\n".join(
            [b"\n" * (PADDING_BYTES - 1), *texts, b"\n" * PADDING_BYTES]
        )
        self.data = np.frombuffer(self.joined, np.uint8)
        self.starts = PADDING_BYTES + counts_to_offsets(
            [len(text) + 1 for text in texts]
        )

    def eight_bytes(self) -> np.ndarray:
        """Return a view of the eight bytes at each offset as a little-endian uint64."""
        return np.ndarray(len(self.data) - 7, "<u8", self.joined, strides=(1,))

    def word_ranges(
        self, byte_table: bytes = NON_WHITESPACE_TABLE
    ) -> tuple[np.ndarray, np.ndarray]:
        is_word_byte = np.frombuffer(self.joined.translate(byte_table), np.bool_)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        return boundaries[::2].copy(), boundaries[1::2].copy()

    def words(self, byte_table: bytes = NON_WHITESPACE_TABLE) -> WordSpans:
        starts, ends = self.word_ranges(byte_table)
        return WordSpans(
            starts,
            ends,
            self._hashes(starts, ends),
            np.searchsorted(starts, self.starts),
        )

    def _hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        def hash_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            return splitmix64_mix(
                self.eight_bytes()[start] & _LOW_BYTE_MASKS[np.minimum(end - start, 8)]
            )

        lengths = ends - starts
        hashes = hash_block(starts, ends) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        word_idx, block_idx = expand_runs((lengths[long_words] - 1) // 8)
        tail_hashes = hash_block(
            starts[long_words][word_idx] + 8 * (block_idx + 1),
            ends[long_words][word_idx],
        )
        positional_hashes = splitmix64_mix(
            tail_hashes + (block_idx + 1).view(np.uint64)
        )
        hashes[long_words] += np.add.reduceat(
            positional_hashes, np.flatnonzero(block_idx == 0)
        )
        return splitmix64_mix(hashes)


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - counts_to_offsets(counts)[run_idx]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all inputs."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hash_ranges(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return an order-sensitive, offset-independent rolling hash of each ``hashes[start:end]``."""

    def compute_powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes) + 1, base, np.uint64))

    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * compute_powers(_HASH_BASE)[:-1], out=prefix_sums[1:])
    return splitmix64_mix(
        (prefix_sums[ends] - prefix_sums[starts])
        * compute_powers(pow(_HASH_BASE, -1, 2**64))[starts]
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose row i is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
