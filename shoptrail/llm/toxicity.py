"""A toxicity classifier that runs a recurrent network over overlapping sliding windows of a text.

Each word is represented by its vocabulary id and by its prefixes and suffixes, so that unseen inflections of an insult
are still detected. Both provide a learned embedding and count-based evidence of toxicity, which makes the model
effective with only a few hundred labels. A document's score is its maximum window score, regardless of its length.
Labels are per document, so each training step uses the currently highest-scoring window of each document.
"""

from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoptrail.llm import recurrent
from shoptrail.llm.arrays import (
    group_offsets,
    group_indices,
    concat_ranges,
    sum_by_group,
)
from shoptrail.llm.texts import LETTERS_AND_DIGITS, Texts, Words
from shoptrail.llm.training import (
    Adam,
    Sample,
    SampleBound,
    Scorer,
    Weights,
    draw_sample,
    fit_or_constant,
    sigmoid,
)

WINDOW_WORDS = 64
WINDOW_STRIDE = 48
TOXICITY_THRESHOLD = 0.3

# Minimum distinct contexts in the sample for a word to enter the vocabulary. Rarer words use only their affixes.
MIN_WORD_CONTEXTS = 2

_AFFIX_BYTES = range(2, 8)
_AFFIX_BITS = 18
_EMBEDDING, _UNITS = 4, 8
_WINDOWS_PER_PASS = 256
_REMEMBERED_DOCUMENTS = 1024

# Additive smoothing: shrink log-odds towards zero with this many neutral pseudo-counts.
_SMOOTHING = 10
# A marker is a word or affix that has this share of its contexts in toxic text. The prior assumes markers are rare.
_MARKER_SHARE, _MARKER_PRIOR = 0.8, 1e-3
# Embeddings use plain SGD. Adam's normalised updates would let rare words overfit to their documents.
_EMBEDDING_RATE = 0.3


def split_into_windows(
    lengths: np.ndarray, codes: np.ndarray, pad_code: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word codes of all windows, one row per window, and the number of windows per text.

    `codes` holds the concatenated word codes of texts with the given `lengths`. The last window is aligned to the end
    of its text. Texts shorter than a window, including empty ones, are padded with `pad_code`.
    """
    max_starts = np.maximum(lengths - WINDOW_WORDS, 0)
    window_counts = 1 - (-max_starts // WINDOW_STRIDE)
    text_idx = group_indices(window_counts)
    positions = np.minimum(
        concat_ranges(0, window_counts) * WINDOW_STRIDE, max_starts[text_idx]
    )[:, None] + np.arange(WINDOW_WORDS)
    positions = np.where(
        positions < lengths[text_idx, None],
        positions + group_offsets(lengths)[text_idx, None],
        len(codes),
    )
    return np.append(codes, np.int32(pad_code))[positions], window_counts


def _affixes(unique_words: pa.Array) -> np.ndarray:
    """Hash each word's prefixes and suffixes of 2, 3, ... bytes, with one row per affix type and length."""
    words = Texts(unique_words)
    data = np.frombuffer(words.data, np.uint8)
    starts = words.offsets[:-1]
    ends = words.offsets[1:] - 1
    prefixes = np.full(len(starts), 1, np.uint64)
    suffixes = np.full(len(starts), 2, np.uint64)
    rows = []
    for length in range(1, max(_AFFIX_BYTES) + 1):
        prefixes = prefixes << 8 | data[np.minimum(starts + length - 1, ends)]
        suffixes = suffixes << 8 | data[np.maximum(ends - length, starts - 1)]
        if length in _AFFIX_BYTES:
            rows += [prefixes, suffixes]
    return (np.stack(rows) * np.uint64(0x9E3779B97F4A7C15) >> 64 - _AFFIX_BITS).astype(
        np.int32
    )


class Spellings(NamedTuple):
    """Input features, indexed by word along the last axis: vocabulary id, hashed affixes, and evidence."""

    numbers: np.ndarray
    affixes: np.ndarray
    evidence: np.ndarray

    def of_windows(self, windows: np.ndarray) -> tuple["Spellings", np.ndarray]:
        """Return the features of only the words in `windows`, and the windows re-indexed to match."""
        used_codes, reindexed = np.unique(windows, return_inverse=True)
        return Spellings(
            *(field[..., used_codes] for field in self)
        ), reindexed.reshape(windows.shape)


class EvidenceTables(NamedTuple):
    """Evidence lookup tables for vocabulary words and affixes, with one row per evidence type."""

    words: np.ndarray
    affixes: np.ndarray

    def spell(self, word_ids: np.ndarray, affixes: np.ndarray) -> Spellings:
        """Build each word's features, including its own evidence and the maximum evidence over its affixes."""
        affix_evidence = [row[affixes].max(axis=0) for row in self.affixes]
        return Spellings(
            word_ids, affixes, np.vstack([self.words[:, word_ids], *affix_evidence])
        )


def _look_up_words(
    unique_words: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary ids and affix hashes of the words, with an empty padding token appended."""
    unique_words = pa.concat_arrays([unique_words, pa.array([b""], unique_words.type)])
    return pc.index_in(unique_words, vocabulary).fill_null(-1).to_numpy() + 1, _affixes(
        unique_words
    )


@dataclass
class WindowClassifier:
    """A recurrent network that classifies windows from their word and affix embeddings."""

    vocabulary: pa.Array
    leanings: EvidenceTables
    word_embeddings: np.ndarray
    affix_embeddings: np.ndarray
    weights: Weights
    prior: float = 0.0

    def _embedded(self, features: Spellings) -> np.ndarray:
        affix_mean = sum(
            self.affix_embeddings.take(row, axis=0) for row in features.affixes
        ) / len(features.affixes)
        return np.hstack(
            [self.word_embeddings[features.numbers], affix_mean, features.evidence.T]
        )

    def _read(
        self, embeddings: np.ndarray, windows: np.ndarray
    ) -> recurrent.ForwardCache:
        return recurrent.forward(
            self.weights, embeddings.take(windows.T, axis=0).swapaxes(1, 2)
        )

    def logits(self, features: Spellings, windows: np.ndarray) -> np.ndarray:
        """Return the logit of every window."""
        embeddings = self._embedded(features)
        batches = np.array_split(windows, 1 + len(windows) // _WINDOWS_PER_PASS)
        return np.concatenate(
            [self._read(embeddings, batch).logits for batch in batches]
        )

    def learn(
        self,
        features: Spellings,
        windows: np.ndarray,
        labels: np.ndarray,
        optimiser: Adam,
    ) -> None:
        """Run one gradient descent step on the windows' mean cross-entropy loss."""
        cache = self._read(self._embedded(features), windows)
        d_logits = (sigmoid(cache.logits) - labels.astype(np.float32)) / len(labels)
        gradients, d_sequences = recurrent.backward(self.weights, cache, d_logits)
        optimiser.step(gradients)
        d_inputs = (
            d_sequences[:, : 2 * _EMBEDDING].swapaxes(1, 2).reshape(windows.size, -1)
        )
        updates = _EMBEDDING_RATE * sum_by_group(
            windows.T.ravel(), d_inputs, len(features.numbers)
        )
        np.subtract.at(self.word_embeddings, features.numbers, updates[:, :_EMBEDDING])
        np.subtract.at(
            self.affix_embeddings,
            features.affixes,
            updates[:, _EMBEDDING:] / len(features.affixes),
        )

    def score(self, texts: Texts) -> np.ndarray:
        """Return the probability that each text is toxic."""
        words = Words(texts, LETTERS_AND_DIGITS)
        codes, unique_words = words.coded()
        windows, window_counts = split_into_windows(
            words.counts, codes, len(unique_words)
        )
        logits = self.logits(
            self.leanings.spell(*_look_up_words(unique_words, self.vocabulary)), windows
        ).astype(np.float64)
        return sigmoid(
            np.maximum.reduceat(logits, group_offsets(window_counts)[:-1]) + self.prior
        )


def _compute_evidence(counts: np.ndarray, class_priors: np.ndarray) -> np.ndarray:
    """Convert clean and toxic counts, along the first axis, to log-odds and the probability of being a marker."""
    log_clean, log_toxic = (
        np.log1p(count / (_SMOOTHING * prior))
        for count, prior in zip(counts, class_priors)
    )
    clean_log_ratio, toxic_log_ratio = np.log(
        np.array([1 - _MARKER_SHARE, _MARKER_SHARE]) / class_priors
    )
    marker_prob = sigmoid(
        clean_log_ratio * counts[0]
        + toxic_log_ratio * counts[1]
        + np.log(_MARKER_PRIOR)
    )
    return np.stack([log_toxic - log_clean, marker_prob]).astype(np.float32)


class ContextCounts:
    """Per-label counts of the distinct contexts in which a sample's words and affixes occur.

    A context is the trigram centred on a word, so a passage duplicated across documents is counted only once.
    """

    def __init__(self, sample: Sample):
        words = Words(Texts(sample.texts), LETTERS_AND_DIGITS)
        self._codes, unique_words = words.coded()
        self._labels = sample.labels
        self._offsets = words.offsets
        self._sizes = words.counts
        del words

        self._contexts = np.zeros(len(self._codes), np.int64)
        for shift in (1, 0, -1):
            self._contexts = self._contexts * len(unique_words) + np.roll(
                self._codes, shift
            )
        is_toxic = np.repeat(self._labels == 1, self._sizes)
        codes_by_label = [
            self._codes[mask][np.unique(self._contexts[mask], return_index=True)[1]]
            for mask in (~is_toxic, is_toxic)
        ]
        self._by_word = np.stack(
            [
                np.bincount(codes, minlength=len(unique_words) + 1)
                for codes in codes_by_label
            ]
        )
        self._shares = (self._by_word.sum(axis=1) + 1) / (self._by_word.sum() + 2)

        vocab_codes = np.flatnonzero(self._by_word.sum(axis=0) >= MIN_WORD_CONTEXTS)
        self.vocabulary = unique_words.take(vocab_codes)
        self._numbers, self._affixes = _look_up_words(unique_words, self.vocabulary)
        self._by_affix = np.stack(
            [
                sum(np.bincount(row, counts, 1 << _AFFIX_BITS) for row in self._affixes)
                for counts in self._by_word
            ]
        )
        vocab_counts = np.insert(self._by_word[:, vocab_codes], 0, 0, axis=1)
        self.leanings = EvidenceTables(
            _compute_evidence(vocab_counts, self._shares),
            _compute_evidence(self._by_affix, self._shares),
        )
        self._padding = self.leanings.spell(self._numbers[-1:], self._affixes[:, -1:])
        self._recall = lru_cache(_REMEMBERED_DOCUMENTS)(self._unseen)

    def _unseen(self, doc_idx: int) -> tuple[Spellings, np.ndarray]:
        """Return leave-one-out features for a document's distinct words, and its text as indices into them."""
        span = slice(*self._offsets[doc_idx : doc_idx + 2])
        codes, local_codes = np.unique(self._codes[span], return_inverse=True)
        doc_counts = np.bincount(
            local_codes[np.unique(self._contexts[span], return_index=True)[1]],
            minlength=len(codes),
        )
        affixes = self._affixes[:, codes]
        affix_idx = np.unique(affixes.ravel(), return_inverse=True)[1]

        word_counts = self._by_word[:, codes]
        affix_counts = self._by_affix[:, affixes]
        word_counts[self._labels[doc_idx]] -= doc_counts
        affix_counts[self._labels[doc_idx]] -= np.bincount(
            affix_idx, np.tile(doc_counts, len(affixes))
        )[affix_idx].reshape(affixes.shape)
        in_vocab = word_counts.sum(axis=0) >= MIN_WORD_CONTEXTS
        evidence = np.vstack(
            [
                _compute_evidence(word_counts * in_vocab, self._shares),
                _compute_evidence(affix_counts, self._shares).max(axis=1),
            ]
        )
        return (
            Spellings(self._numbers[codes] * in_vocab, affixes, evidence),
            local_codes,
        )

    def as_unseen(
        self, doc_indices: np.ndarray
    ) -> tuple[Spellings, np.ndarray, np.ndarray]:
        """Return the documents' features, windows and window counts, leaving out each document's own contexts."""
        doc_features, doc_codes = zip(*map(self._recall, doc_indices.tolist()))
        offsets = group_offsets(np.array([len(doc.numbers) for doc in doc_features]))
        features = Spellings(
            *(
                np.concatenate(fields, axis=-1)
                for fields in zip(*doc_features, self._padding)
            )
        )
        codes = np.concatenate(
            [local_codes + offset for local_codes, offset in zip(doc_codes, offsets)]
        )
        return features, *split_into_windows(
            self._sizes[doc_indices], codes, offsets[-1]
        )


def fit_window_reader(
    sample: Sample, steps: int = 200, seed: int = 0
) -> WindowClassifier:
    """Train the model on a sample that contains both classes."""
    rng = np.random.default_rng(seed)
    counts = ContextCounts(sample)
    embedding_tables = [
        np.zeros((table.shape[1], _EMBEDDING), np.float32) for table in counts.leanings
    ]
    weights = recurrent.initial_weights(
        2 * _EMBEDDING + sum(map(len, counts.leanings)), _UNITS, rng
    )
    model = WindowClassifier(
        counts.vocabulary, counts.leanings, *embedding_tables, weights, sample.log_odds
    )

    optimiser = Adam(weights, steps, rate=0.03)
    for doc_indices in sample.balanced_batches(steps, 32, rng):
        features, windows, window_counts = counts.as_unseen(doc_indices)
        logit_order = np.lexsort(
            [model.logits(features, windows), group_indices(window_counts)]
        )
        top_windows = windows[logit_order[np.cumsum(window_counts) - 1]]
        model.learn(
            *features.of_windows(top_windows), sample.labels[doc_indices], optimiser
        )
    return model


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleBound = SampleBound(),
    steps: int = 200,
    seed: int = 0,
) -> Scorer:
    """Train a toxicity classifier from `labels` (`doc_id`, `label`: 1 is toxic), on a sample capped by `limits`.

    If only one class is present, the model always predicts it. With no labels, it scores every text as non-toxic.
    """
    fit = partial(fit_window_reader, steps=steps, seed=seed)
    return fit_or_constant(draw_sample(docs, labels, limits), fit, unlabelled=0.0)
