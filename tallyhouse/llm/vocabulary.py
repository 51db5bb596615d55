"""Worker-local byte-level BPE tokenizer: encoding, chunk boundary repair and decoding.

The tokenizer never merges across a word boundary, where whitespace follows non-whitespace. A text's
token ids are therefore the concatenated ids of its words, each including its leading whitespace.
Words repeat, so their ids are cached. Ids are packed into bytes, two per id if the vocabulary fits.
"""

import json
import re
from bisect import bisect_right
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.texts import NON_WHITESPACE_TABLE, to_list_array, counts_to_offsets

MAX_CACHED_WORDS = 600_000
MAX_CACHED_BYTES = 16 * 2**20

# Unicode whitespace. Python's definition also includes the four separators U+001C to U+001F.
_WHITESPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_PATTERN = re.compile(f"[{_WHITESPACE}]*+[^{_WHITESPACE}]+|[{_WHITESPACE}]+")
_NEXT_WORD_END_PATTERN = re.compile(f"[{_WHITESPACE}]*+[^{_WHITESPACE}]*+")
_PREVIOUS_WORD_END_PATTERN = re.compile(f"[^{_WHITESPACE}]*+[{_WHITESPACE}]*+")


class Vocabulary:
    """Tokenizer built from the contents of a ``tokenizers`` file, which must be byte-level BPE."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer["use_regex"]
            or any(
                token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
                for token in config["added_tokens"]
            )
        ):
            raise ValueError(
                "chunks can only be joined exactly for plain byte-level BPE"
            )
        self._definition = json.dumps(config | {"truncation": None, "padding": None})
        self._ids_of_word: dict[str, bytes] = {}
        self._remembered_bytes = 0

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each text. Uncached words are tokenized in batches."""
        self._forget_surplus()
        words, offsets = _split_words(texts)
        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([word for word in unique_words if word not in self._ids_of_word])
        ids = pa.array(
            list(map(self._ids_of_word.get, unique_words)), pa.binary()
        ).take(words.indices)
        return pc.binary_join(to_list_array(ids, offsets), b"").to_pylist()

    def join(self, chunks: list[bytes], encoded_chunks: list[bytes]) -> np.ndarray:
        """Merge the chunks' packed ids into those of the full text, re-encoding at boundaries."""
        chunk_texts = [chunk.decode() for chunk in chunks]
        text = "".join(chunk_texts)
        chunk_ids = b"".join(encoded_chunks)
        reversed_text = text[::-1]
        id_size = self._id_type.itemsize
        char_ends = memoryview(
            np.cumsum(self._chars[np.frombuffer(chunk_ids, self._id_type)])
        )

        def find_previous_word_end(pos: int) -> int:
            return (
                len(text)
                - _PREVIOUS_WORD_END_PATTERN.match(reversed_text, len(text) - pos).end()
            )

        def to_packed_offset(pos: int) -> int:
            return id_size * bisect_right(char_ends, pos)

        segments, repaired_until = [], 0
        for boundary in accumulate(map(len, chunk_texts[:-1])):
            if boundary <= repaired_until:
                continue
            start = find_previous_word_end(boundary)
            end = _NEXT_WORD_END_PATTERN.match(text, boundary).end()
            reencoded = self._encode(text[start:end])
            # Extend each side word by word until its outermost id matches the per-chunk encoding.
            while start > repaired_until and not chunk_ids.startswith(
                reencoded[:id_size], to_packed_offset(start)
            ):
                start, prev_pos = find_previous_word_end(start), start
                reencoded = self._encode(text[start:prev_pos]) + reencoded
            while end < len(text) and not chunk_ids.endswith(
                reencoded[-id_size:], 0, to_packed_offset(end)
            ):
                prev_pos = end
                end = _NEXT_WORD_END_PATTERN.match(text, end).end()
                reencoded += self._encode(text[prev_pos:end])
            segments += (
                chunk_ids[to_packed_offset(repaired_until) : to_packed_offset(start)],
                reencoded,
            )
            repaired_until = end
        return np.frombuffer(
            b"".join([*segments, chunk_ids[to_packed_offset(repaired_until) :]]),
            self._id_type,
        )

    def spell(self, packed_ids: bytes) -> bytes:
        return b"".join(
            self._spellings[np.frombuffer(packed_ids, self._id_type)].tolist()
        )

    def decode_all(self, ids: pa.Array) -> list[str]:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        token_bytes = self._spelling_column.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        texts = pc.binary_join(to_list_array(token_bytes, offsets), b"")
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _encode(self, text: str) -> bytes:
        words = _WORD_PATTERN.findall(text)
        for word in words:
            if word not in self._ids_of_word:
                ids = self._tokenizer.encode(word, add_special_tokens=False).ids
                self._ids_of_word[word] = np.array(ids, self._id_type).tobytes()
                self._remembered_bytes += len(self._ids_of_word[word])
        return b"".join(map(self._ids_of_word.__getitem__, words))

    def _learn(self, words: list[str], batch_size: int = 2000) -> None:
        for batch in (
            words[i : i + batch_size] for i in range(0, len(words), batch_size)
        ):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            packed_ids = np.array(encoding.ids, self._id_type).tobytes()
            ends = (
                self._id_type.itemsize * np.cumsum(np.bincount(encoding.word_ids))
            ).tolist()
            self._ids_of_word.update(
                zip(
                    batch,
                    (packed_ids[start:end] for start, end in zip([0, *ends], ends)),
                )
            )
            self._remembered_bytes += len(packed_ids)

    def _forget_surplus(self) -> None:
        """Trim the cache to its limits, evicting newest first since frequent words appear early."""
        cache = self._ids_of_word
        while (
            len(cache) > MAX_CACHED_WORDS or self._remembered_bytes > MAX_CACHED_BYTES
        ):
            self._remembered_bytes -= len(cache.popitem()[1])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _spellings(self) -> np.ndarray:
        """Lookup table from token id to bytes, with a trailing empty entry for unknown ids.

        The tokenizer file maps printable bytes to themselves and the rest to U+0100 onwards.
        """
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(
            enumerate(sorted(set(range(256)).difference(printable)), 256)
        )
        config = json.loads(self._definition)
        vocabulary = config["model"]["vocab"].items()
        bytes_by_id = {
            i: token.translate(byte_decoder).encode("latin-1")
            for token, i in vocabulary
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        return np.array(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 2)], dtype=object
        )

    @cached_property
    def _spelling_column(self) -> pa.Array:
        return pa.array(self._spellings, pa.binary())

    @cached_property
    def _chars(self) -> np.ndarray:
        """Number of UTF-8 characters that start within each token's bytes."""
        return np.array(
            [sum(byte & 0xC0 != 0x80 for byte in token) for token in self._spellings]
        )

    @cached_property
    def _id_type(self) -> np.dtype:
        return np.dtype("<u2" if len(self._spellings) <= 2**16 else "<u4")


def _split_words(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of all texts and the offset of each text's first word.

    Skipping a split is always safe, so none is made after a character that shares its lead byte
    with non-ASCII whitespace: C2 for two-byte characters, or E1 to E3 for three-byte ones.
    """
    joined = b"".join(texts)
    text_offsets = counts_to_offsets(list(map(len, texts)))
    data = np.frombuffer(joined, np.uint8)
    is_word_byte = np.frombuffer(joined.translate(NON_WHITESPACE_TABLE), bool)
    may_be_whitespace = (data[1:-2] == 0xC2) | (data[:-3] >= 0xE1) & (data[:-3] <= 0xE3)
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[3:-1] = is_word_byte[2:-1] & ~is_word_byte[3:] & ~may_be_whitespace
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, joined))
    )
    return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)
