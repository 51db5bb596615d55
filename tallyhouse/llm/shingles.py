"""Compute word shingle sets, their MinHash signatures and their exact intersection sizes."""

from collections.abc import Sequence

import numpy as np

from tallyhouse.llm.texts import TextBuffer, expand_runs, counts_to_offsets, hash_ranges

SIGNATURE_TOKENS = 128

_MINHASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(2**32, size=SIGNATURE_TOKENS, dtype=np.uint32) | 1
)
_MAX_MATRIX_CELLS = 2**22


def compute_shingle_sets(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    Only ASCII letters are lowercased. A text with fewer words yields a single shingle of all its
    words, and a text with no words yields none.
    """
    words = TextBuffer([text.lower() for text in texts]).words()
    n_words = np.diff(words.first)
    n_shingles = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    text_idx, positions = expand_runs(n_shingles)
    starts = words.first[text_idx] + positions
    hashes = hash_ranges(
        words.hashes,
        starts,
        np.minimum(starts + shingle_size, words.first[text_idx + 1]),
    )
    sorted_hashes = map(np.sort, np.split(hashes, counts_to_offsets(n_shingles)[1:-1]))
    return [np.append(arr[:1], arr[1:][arr[1:] != arr[:-1]]) for arr in sorted_hashes]


def compute_minhash_signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the low 16 bits of each set's minimum under each permutation, or zeros if empty."""
    sizes = np.array([len(shingles) for shingles in sets])
    members = np.concatenate(sets).astype(np.uint32)
    starts = counts_to_offsets(sizes[sizes > 0])[:-1]
    signatures = np.zeros((len(sets), SIGNATURE_TOKENS), np.uint16)
    min_hashes = [
        np.minimum.reduceat(members * multiplier, starts)
        for multiplier in _MINHASH_MULTIPLIERS
    ]
    signatures[sizes > 0] = np.stack(min_hashes, axis=1).astype(np.uint16)
    return signatures


def compute_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful.

    Members that occur in just one set or in all sets only need counting. The rest form a binary
    incidence matrix, which is multiplied by its transpose in column blocks to bound memory use.
    """
    set_idx, _ = expand_runs(np.array([len(shingles) for shingles in sets]))
    members = np.concatenate(sets)
    order = np.argsort(members, kind="stable")
    members, set_idx = members[order], set_idx[order]
    is_first = np.append(True, members[1:] != members[:-1])
    doc_freq = np.diff(np.flatnonzero(is_first), append=len(members))
    intersection_sizes = np.full(
        (len(sets), len(sets)), np.count_nonzero(doc_freq == len(sets))
    )

    is_partly_shared = np.repeat((doc_freq > 1) & (doc_freq < len(sets)), doc_freq)
    set_idx = set_idx[is_partly_shared]
    column_idx = np.cumsum(is_first[is_partly_shared]) - 1
    n_columns = column_idx.max(initial=-1) + 1
    block_size = _MAX_MATRIX_CELLS // len(sets)
    for start in range(0, n_columns, block_size):
        block = slice(*np.searchsorted(column_idx, [start, start + block_size]))
        matrix = np.zeros((len(sets), min(block_size, n_columns - start)), np.float32)
        matrix[set_idx[block], column_idx[block] - start] = 1
        intersection_sizes += (matrix @ matrix.T).astype(np.int64)
    return intersection_sizes
