"""Feature extraction, training and batch scoring for the toxicity classifier.

Each word is represented by its word embedding concatenated with the sum of its character n-gram
embeddings: all 4-byte substrings, plus prefixes of up to 8 bytes. This lets the model recognise
unseen variants of known toxic words.

A text is split into overlapping windows that cover all its words, and is scored by its most toxic
window. Labels apply to whole texts, so training alternates between selecting each text's
highest-scoring window and fitting on those windows (multiple-instance learning).
"""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.label_model import sigmoid
from tallyhouse.llm.recurrent import (
    Adam,
    ForwardPass,
    Weights,
    init_weights,
    scatter_add_rows,
)
from tallyhouse.llm.texts import (
    ALPHANUMERIC_TABLE,
    TextBuffer,
    to_utf8_bytes,
    expand_runs,
    counts_to_offsets,
)

WINDOW_WORDS, STRIDE_WORDS = 32, 24
EMBEDDING_SIZE, HIDDEN_SIZE = 8, 12
GRAM_BYTES, STEM_BYTES = 4, 8

ROUNDS = 3
STEPS_PER_ROUND = 60
WINDOWS_PER_STEP = 96
NETWORK_RATE = 0.02
RATE_DECAY = 0.4
EMBEDDING_RATE = 0.15
WORD_DROPOUT = 0.3
WINDOWS_PER_PASS = 1024

_SEPARATOR_TABLE = bytes(
    byte if ALPHANUMERIC_TABLE[byte] else ord("\n") for byte in range(256)
)


class ModelInputs:
    """A batch of texts encoded as windows of vocabulary indices. The last index is padding."""

    def __init__(self, column: pa.Array) -> None:
        texts = TextBuffer(
            [
                text.translate(_SEPARATOR_TABLE)
                for text in to_utf8_bytes(pc.utf8_lower(column))
            ]
        )
        words = texts.words()
        self.tokens, self.word_keys = pd.factorize(words.hashes)
        self.first_token, self.padding = words.first, len(self.word_keys)

        occurrence_idx = np.empty(self.padding, np.int64)
        occurrence_idx[self.tokens] = np.arange(len(self.tokens))
        starts = words.starts[occurrence_idx]
        lengths = (words.ends - words.starts)[occurrence_idx]
        self.first_gram, self.gram_keys = _extract_char_ngrams(
            texts, starts - 1, lengths + 2
        )

        max_offsets = np.maximum(np.diff(words.first) - WINDOW_WORDS, 0)
        n_windows = 1 - (-max_offsets // STRIDE_WORDS)
        self.first_window, (self.owner, window_idx) = counts_to_offsets(
            n_windows
        ), expand_runs(n_windows)
        window_starts = words.first[self.owner] + np.minimum(
            window_idx * STRIDE_WORDS, max_offsets[self.owner]
        )
        positions = window_starts[:, None] + np.arange(WINDOW_WORDS)
        positions[positions >= words.first[self.owner + 1, None]] = -1
        self.windows = np.append(self.tokens, self.padding)[positions]

    def grams_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return indices into ``word_ids`` and ``gram_keys`` for each n-gram of the given words."""
        word_idx, positions = expand_runs(
            self.first_gram[word_ids + 1] - self.first_gram[word_ids]
        )
        return word_idx, self.first_gram[word_ids][word_idx] + positions

    def worst_windows(self, logits: np.ndarray) -> np.ndarray:
        return np.lexsort([logits, self.owner])[self.first_window[1:] - 1]


@dataclass(frozen=True)
class Embedding:
    """An embedding table with one row per known key and a final all-zero row for unknown keys.

    The initial vectors are derived from the training labels. ``own_part`` holds a single text's
    contribution for each label, which training subtracts (leave-one-out) to avoid target leakage.
    """

    keys: pd.Index
    table: np.ndarray
    own_part: np.ndarray

    def as_if_new(self, rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        vectors = self.table[rows]
        vectors[:, 0] -= self.own_part[labels, rows]
        return vectors

    def descend(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        np.subtract.at(
            self.table, rows[rows >= 0], EMBEDDING_RATE * gradients[rows >= 0]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. Its size is bounded by the size of the training sample."""

    words: Embedding
    grams: Embedding
    weights: Weights
    length_penalty: float = 0.5

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic.

        More windows make a false positive more likely, so the odds of the highest-scoring window
        are divided by the window count raised to the power ``length_penalty``.
        """
        inputs = ModelInputs(texts)
        max_logits = np.maximum.reduceat(
            self.window_logits(inputs), inputs.first_window[:-1]
        )
        return sigmoid(
            max_logits - self.length_penalty * np.log(np.diff(inputs.first_window))
        )

    def vectors(self, inputs: ModelInputs) -> np.ndarray:
        word_rows = np.append(self.words.keys.get_indexer(inputs.word_keys), -1)
        ngram_rows = self.grams.keys.get_indexer(inputs.gram_keys)
        word_idx = np.repeat(np.arange(len(word_rows)), np.diff(inputs.first_gram))
        ngram_sums = [
            np.bincount(word_idx, column[ngram_rows], len(word_rows))
            for column in self.grams.table.T
        ]
        return np.column_stack([self.words.table[word_rows], *ngram_sums]).astype(
            np.float32
        )

    def window_logits(self, inputs: ModelInputs) -> np.ndarray:
        vectors, logits = self.vectors(inputs), []
        for start in range(0, len(inputs.windows), WINDOWS_PER_PASS):
            windows, word_ids = _reindex_windows(
                inputs.windows[start : start + WINDOWS_PER_PASS]
            )
            logits.append(ForwardPass(self.weights, vectors[word_ids], windows).logits)
        return np.concatenate(logits)


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fit the model by backpropagation. If a class is missing, it predicts a constant base rate."""
    rng = np.random.default_rng(seed)
    inputs = ModelInputs(texts)
    weights = init_weights(2 * EMBEDDING_SIZE, HIDDEN_SIZE, rng)
    model = ToxicityModel(*_init_embeddings(inputs, labels), weights)
    if labels.all() or not labels.any():
        weights["output"][:] = 0
        weights["output_bias"][:] = np.log((labels.sum() + 0.5) / ((~labels).sum() + 1))
        return replace(model, length_penalty=0)

    optimiser = Adam(NETWORK_RATE)
    word_rows = np.append(model.words.keys.get_indexer(inputs.word_keys), -1)
    ngram_rows = model.grams.keys.get_indexer(inputs.gram_keys)

    def train_step(batch: np.ndarray, is_toxic: np.ndarray) -> None:
        windows, word_ids = _reindex_windows(2 * batch + is_toxic[:, None])
        word_ids, word_labels = np.divmod(word_ids, 2)
        word_idx, ngram_idx = inputs.grams_of(word_ids)
        # Word dropout forces the model to learn from the character n-grams as well.
        masked_rows = np.where(
            rng.random(len(word_ids)) < WORD_DROPOUT, -1, word_rows[word_ids]
        )
        ngram_sums = scatter_add_rows(
            model.grams.as_if_new(ngram_rows[ngram_idx], word_labels[word_idx]),
            word_idx,
            len(word_ids),
        )
        vectors = np.hstack(
            [model.words.as_if_new(masked_rows, word_labels), ngram_sums]
        )
        forward = ForwardPass(weights, vectors, windows, keep_gates=True)
        gradients, d_vectors = forward.backward(
            (sigmoid(forward.logits) - is_toxic) / len(windows)
        )
        optimiser.step(weights, gradients)
        model.words.descend(masked_rows, d_vectors[:, :EMBEDDING_SIZE])
        model.grams.descend(ngram_rows[ngram_idx], d_vectors[word_idx, EMBEDDING_SIZE:])

    clean_windows = np.flatnonzero(~labels[inputs.owner])
    initial_logits = model.vectors(inputs).sum(axis=1)[inputs.windows].max(axis=1)
    for round_idx in range(ROUNDS):
        top_windows = inputs.worst_windows(
            model.window_logits(inputs) if round_idx else initial_logits
        )
        optimiser.rate = NETWORK_RATE * RATE_DECAY**round_idx
        pools = top_windows[labels], top_windows[~labels], clean_windows
        for _ in range(STEPS_PER_ROUND):
            batch_idx = np.concatenate(
                [rng.choice(pool, WINDOWS_PER_STEP // 3) for pool in pools]
            )
            batch = inputs.windows[batch_idx]
            # A truncated clean window is still clean, so pad two to simulate empty and short texts.
            batch[-1], batch[-2, rng.integers(WINDOW_WORDS) :] = (
                inputs.padding,
                inputs.padding,
            )
            train_step(batch, labels[inputs.owner[batch_idx]])
    return model


def _reindex_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows reindexed against their distinct word ids, along with those ids."""
    indices, word_ids = pd.factorize(windows.ravel())
    return indices.reshape(windows.shape), word_ids


def _extract_char_ngrams(
    texts: TextBuffer, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word offsets and the n-grams. Word ranges include a separator on each side."""
    n_substrings = np.maximum(lengths - GRAM_BYTES + 1, 0)
    n_prefixes = np.clip(lengths, GRAM_BYTES, STEM_BYTES) - GRAM_BYTES
    offsets = counts_to_offsets(np.append(n_substrings + n_prefixes, 0))
    positions = np.arange(offsets[-1]) + np.repeat(
        starts - n_prefixes - offsets[:-2], n_substrings + n_prefixes
    )
    ngrams = texts.eight_bytes()[positions] & 256**GRAM_BYTES - 1
    for prefix_idx, size in enumerate(range(GRAM_BYTES + 1, STEM_BYTES + 1)):
        word_ids = np.flatnonzero(n_prefixes > prefix_idx)
        ngrams[offsets[word_ids] + prefix_idx] = (
            texts.eight_bytes()[starts[word_ids]] & 256**size - 1
        )
    return offsets, ngrams


def _init_embeddings(
    inputs: ModelInputs, labels: np.ndarray
) -> tuple[Embedding, Embedding]:
    codes, ngram_keys = pd.factorize(inputs.gram_keys)
    word_doc_freq = np.zeros((2, inputs.padding))
    ngram_doc_freq = np.zeros((2, len(ngram_keys)))
    for label, tokens in zip(
        labels.astype(int), np.split(inputs.tokens, inputs.first_token[1:])
    ):
        word_ids = pd.unique(tokens)
        word_doc_freq[label, word_ids] += 1
        ngram_doc_freq[label, pd.unique(codes[inputs.grams_of(word_ids)[1]])] += 1
    return _init_embedding(inputs.word_keys, word_doc_freq), _init_embedding(
        ngram_keys, ngram_doc_freq
    )


def _init_embedding(keys: np.ndarray, doc_freq: np.ndarray) -> Embedding:
    """Initialise vectors for keys in at least two texts, all zero except the first component.

    That component is a prior: a lower confidence bound on the log-count ratio between toxic and
    clean texts (Wang and Manning, 2012). It steers training towards the few words in a long text
    that account for its label.
    """

    def compute_prior(counts: np.ndarray) -> np.ndarray:
        clean, toxic = np.maximum(counts, 0) + 0.5
        log_ratio = np.log(toxic / total_toxic * total_clean / clean)
        return np.append(
            np.maximum(log_ratio - 2 * np.sqrt(1 / toxic + 1 / clean), 0), 0
        )

    in_vocab, (total_clean, total_toxic) = (
        doc_freq.sum(axis=0) >= 2,
        doc_freq.sum(axis=1) + 1,
    )
    vocab_freq = doc_freq[:, in_vocab]
    table = np.zeros((in_vocab.sum() + 1, EMBEDDING_SIZE), np.float32)
    table[:, 0] = compute_prior(vocab_freq)
    leakage = np.float32(
        [
            compute_prior(vocab_freq) - compute_prior(vocab_freq - one_hot[:, None])
            for one_hot in np.eye(2)
        ]
    )
    return Embedding(pd.Index(keys[in_vocab]), table, leakage)
