"""A quality classifier that learns which passages matter from document-level labels.

This is attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018). Every passage is encoded, gated
attention weights the passages within each document, and a logistic unit scores their weighted mean.
"""

import zlib
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from shoptrail.llm.arrays import group_offsets, group_indices, concat_ranges
from shoptrail.llm.texts import (
    NOT_WHITE_SPACE,
    Texts,
    Words,
    byte_set,
    iter_text_batches,
)
from shoptrail.llm.training import (
    Adam,
    Sample,
    SampleBound,
    Scorer,
    Weights,
    draw_sample,
    fit_or_constant,
    init_layer_weights,
    score_column,
    sigmoid,
)

PASSAGE_WORDS = 64
QUALITY_THRESHOLD = 0.3

_WORD_BUCKETS = 256
_ENCODING, _ATTENTION = 32, 16

# Byte classes: lowercase, uppercase, non-ASCII, digits, spaces and tabs, line breaks, and groups of punctuation.
_BYTE_CLASSES = (
    rb"""[a-z] [A-Z] [\x80-\xFF] [0-9] [\x20\t] [\r\n] [.,;:] [!?] ['"()-] .""".split()
)
_BYTE_TO_CLASS = (
    np.argmax(
        [*(list(byte_set(pattern)) for pattern in _BYTE_CLASSES), [1] * 256], axis=0
    )
    .astype(np.uint8)
    .tobytes()
)
_BYTE_CLASS_COUNT = len(_BYTE_CLASSES) + 1


def _shares(
    rows: np.ndarray, values: np.ndarray, num_rows: int, num_bins: int
) -> np.ndarray:
    """Return the square root of each passage's normalised histogram, so every non-empty row is a unit vector."""
    counts = (
        np.bincount(rows * num_bins + values, minlength=num_rows * num_bins)
        .reshape(-1, num_bins)
        .astype(np.float32)
    )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def passage_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages of up to `PASSAGE_WORDS` words; return their features and count per text.

    The features are byte-class bigrams, a hashed bag of words, and length and repetition statistics. A text with no
    words produces one passage.
    """
    words = Words(texts, NOT_WHITE_SPACE)
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    doc_idx = group_indices(passage_counts)
    position = concat_ranges(0, passage_counts)
    word_starts = (
        words.offsets[doc_idx]
        + position * words.counts[doc_idx] // passage_counts[doc_idx]
    )
    byte_starts = np.where(
        position == 0, texts.offsets[doc_idx], np.append(words.starts, 0)[word_starts]
    )
    word_counts = np.diff(word_starts, append=len(words))
    byte_counts = np.diff(byte_starts, append=len(texts.data))
    passage_idx = group_indices(word_counts)
    num_passages = len(word_counts)

    classes = texts.mapped(_BYTE_TO_CLASS)
    class_bigrams = _shares(
        group_indices(byte_counts),
        np.roll(classes, 1) * _BYTE_CLASS_COUNT + classes,
        num_passages,
        _BYTE_CLASS_COUNT**2,
    )
    word_ids, vocabulary = words.coded()
    buckets = (
        np.fromiter(
            map(zlib.crc32, vocabulary.to_numpy(zero_copy_only=False)), np.int64
        )
        % _WORD_BUCKETS
    )
    bag_of_words = _shares(passage_idx, buckets[word_ids], num_passages, _WORD_BUCKETS)

    keys = passage_idx * len(vocabulary) + word_ids
    repeats = [
        np.bincount(passage_idx[1:], np.diff(key_seq) == 0, num_passages)
        for key_seq in (keys, np.sort(keys))
    ]
    divisor = np.maximum(word_counts, 1)
    stats = [
        *(2 * n / divisor for n in repeats),
        np.log1p(word_counts) / 4,
        np.tanh(byte_counts / divisor / 10),
    ]
    return (
        np.column_stack(
            [class_bigrams, bag_of_words / 4, *np.array(stats, np.float32)]
        ),
        passage_counts,
    )


@dataclass
class PassageAttention:
    """A gated attention network. Its inputs are a batch's passage features and the passage count of each document."""

    weights: Weights
    prior: float = 0.0

    @classmethod
    def untrained(
        cls, num_features: int, rng: np.random.Generator
    ) -> "PassageAttention":
        """Return a network with randomly initialised weights."""
        return cls(
            {
                "encode": init_layer_weights(rng, 16, num_features, _ENCODING),
                "encode_bias": np.zeros(_ENCODING, np.float32),
                "content": init_layer_weights(rng, _ENCODING, _ENCODING, _ATTENTION),
                "gate": init_layer_weights(rng, _ENCODING, _ENCODING, _ATTENTION),
                "attend": init_layer_weights(rng, _ATTENTION, _ATTENTION),
                "output": init_layer_weights(rng, _ENCODING, _ENCODING),
                "output_bias": np.zeros(1, np.float32),
            }
        )

    def forward(
        self, features: np.ndarray, passage_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Return each document's logit, each passage's attention weight, and the activations used by `gradients`."""
        weights = self.weights
        starts = group_offsets(passage_counts)[:-1]
        doc_idx = group_indices(passage_counts)
        encoded = np.tanh(features @ weights["encode"] + weights["encode_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = sigmoid(encoded @ weights["gate"])
        energy = (content * gate) @ weights["attend"]
        attention = np.exp(energy - np.maximum.reduceat(energy, starts)[doc_idx])
        attention /= np.add.reduceat(attention, starts)[doc_idx]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        return (
            pooled @ weights["output"] + weights["output_bias"],
            attention,
            (encoded, content, gate, pooled),
        )

    def gradients(
        self, features: np.ndarray, passage_counts: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Return the gradients of the mean cross-entropy loss over the documents."""
        weights = self.weights
        doc_idx = group_indices(passage_counts)
        logits, attention, (encoded, content, gate, pooled) = self.forward(
            features, passage_counts
        )
        d_logits = (sigmoid(logits) - labels.astype(logits.dtype)) / len(labels)
        d_passage_logits = d_logits[doc_idx] * attention
        d_energy = d_passage_logits * ((encoded - pooled[doc_idx]) @ weights["output"])
        d_gated = np.outer(d_energy, weights["attend"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_via_attention = d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_encoded = (
            np.outer(d_passage_logits, weights["output"]) + d_via_attention
        ) * (1 - encoded**2)
        return {
            "encode": features.T @ d_encoded,
            "encode_bias": d_encoded.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attend": d_energy @ (content * gate),
            "output": d_logits @ pooled,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def score(self, texts: Texts) -> np.ndarray:
        """Return the probability that each text is of good quality."""
        return sigmoid(
            self.forward(*passage_features(texts))[0].astype(np.float64) + self.prior
        )


def fit_passage_attention(
    sample: Sample, steps: int = 600, seed: int = 0
) -> PassageAttention:
    """Train the network on a sample that contains both classes."""
    rng = np.random.default_rng(seed)
    fp16_batches = [
        (x.astype(np.float16), counts)
        for x, counts in map(passage_features, iter_text_batches(sample.texts))
    ]
    features, passage_counts = map(np.concatenate, zip(*fp16_batches))
    starts = group_offsets(passage_counts)
    model = PassageAttention.untrained(features.shape[1], rng)
    optimiser = Adam(model.weights, steps, rate=0.02, decay=0.05)
    for rows in sample.balanced_batches(steps, 64, rng):
        batch_features = features[
            concat_ranges(starts[rows], passage_counts[rows])
        ].astype(np.float32)
        optimiser.step(
            model.gradients(batch_features, passage_counts[rows], sample.labels[rows])
        )
    model.prior = sample.log_odds
    return model


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleBound = SampleBound(),
    steps: int = 600,
    seed: int = 0,
) -> Scorer:
    """Train a quality classifier from `labels` (`doc_id`, `label`: 1 is good), on a sample limited by `bound`.

    If only one class is present, every text is scored as that class. With no labels, every text is scored as good.
    """
    fit = partial(fit_passage_attention, steps=steps, seed=seed)
    return fit_or_constant(draw_sample(docs, labels, bound), fit, unlabelled=1.0)


def filter_by_quality(
    docs: DataFrame, model: Scorer, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least `threshold`. Scores depend only on `text`; a null text is treated as empty."""
    return docs.filter(score_column(docs, model) >= threshold)
