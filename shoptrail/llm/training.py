"""Shared classifier utilities: size-limited training samples, an optimiser, and DataFrame scoring."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from shoptrail.llm.texts import Texts, map_text_batches
from shoptrail.workspace import cached

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleBound:
    """Per-label limits on the collected training sample. Texts longer than a tenth of `text_bytes` are skipped."""

    rows: int = 3000
    text_bytes: int = 12 << 20


@dataclass(frozen=True)
class Sample:
    """Distinct texts with their 0/1 labels, and the document count per label in the full corpus."""

    texts: pa.Array
    labels: np.ndarray
    totals: dict[int, int]

    def balanced_batches(
        self, steps: int, batch_size: int, rng: np.random.Generator
    ) -> Iterator[np.ndarray]:
        """Yield the row indices of `steps` class-balanced batches."""
        indices_by_label = [np.flatnonzero(self.labels == label) for label in (0, 1)]
        for _ in range(steps):
            yield np.concatenate(
                [rng.choice(indices, batch_size // 2) for indices in indices_by_label]
            )

    @property
    def log_odds(self) -> float:
        """The prior log-odds of label 1 in the corpus, added to the logits of a model trained on balanced batches."""
        return float(np.log(self.totals[1] / self.totals[0]))


def _sample_ids(
    labelled_ids: DataFrame, label: int, total: int, max_rows: int
) -> DataFrame:
    downsampled = labelled_ids.filter(
        f"label = {label} AND pmod(xxhash64(doc_id), {total + 1}) < {2 * max_rows}"
    )
    return downsampled.orderBy(xxhash64("doc_id")).limit(max_rows)


def _collect_texts(texts: DataFrame, limits: SampleBound) -> pa.Table:
    """Collect texts in `hash` order up to the row and byte limits, fetching their sizes first to find the cut-off."""
    sizes = (
        texts.selectExpr("hash", "octet_length(text) AS size")
        .orderBy("hash")
        .limit(limits.rows)
        .toArrow()
    )
    selected_hashes = sizes["hash"].to_numpy()[
        sizes["size"].to_numpy().cumsum() <= limits.text_bytes
    ]
    return (
        texts.filter(
            f"hash <= {selected_hashes[-1]}" if len(selected_hashes) else "false"
        )
        .toArrow()
        .sort_by("hash")
    )


def _build_sample(
    docs: DataFrame, labelled_ids: DataFrame, limits: SampleBound
) -> Sample:
    totals = {0: 0, 1: 0} | dict(labelled_ids.groupBy("label").count().collect())
    negatives, positives = (
        _sample_ids(labelled_ids, label, total, limits.rows)
        for label, total in totals.items()
    )
    texts = (
        docs.selectExpr("doc_id", "coalesce(string(text), '') AS text")
        .join(broadcast(negatives.union(positives).distinct()), "doc_id")
        .filter(f"octet_length(text) <= {limits.text_bytes // 10}")
        .selectExpr("label", "text", "xxhash64(text) AS hash")
    )
    with cached(texts.distinct()) as unique_texts:
        table = pa.concat_tables(
            _collect_texts(unique_texts.filter(f"label = {label}"), limits)
            for label in totals
        )
    return Sample(table["text"].combine_chunks(), table["label"].to_numpy(), totals)


def draw_sample(docs: DataFrame, labels: DataFrame, limits: SampleBound) -> Sample:
    """Collect labelled texts, sampled by hash so that the result does not depend on partitioning or row order.

    `labels` has `doc_id` and `label`. Rows whose label is neither 0 nor 1, or that match no document, are ignored.
    An id with both labels is treated as 1. Null text is treated as empty.
    """
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("int(max(label)) AS label"))
    )
    with cached(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    ) as labelled_ids:
        return _build_sample(docs, labelled_ids, limits)


def sample_texts(docs: DataFrame, limits: SampleBound) -> list[str]:
    """Collect a hash-based sample of texts from all documents with a non-null id."""
    return _build_sample(
        docs, docs.selectExpr("doc_id", "0 AS label").dropna(), limits
    ).texts.to_pylist()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def init_layer_weights(
    rng: np.random.Generator, fan_in: int, *shape: int
) -> np.ndarray:
    """Return random initial weights of the given shape, scaled for units with `fan_in` inputs."""
    return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)


class Adam:
    """In-place Adam optimiser with decoupled weight decay and linear learning rate decay to zero over `steps`."""

    def __init__(self, weights: Weights, steps: int, rate: float, decay: float = 0.0):
        self._weights = weights
        self._steps = steps
        self._rate = rate
        self._decay = decay
        self._moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in weights.items()
        }
        self._taken = 0

    def step(self, gradients: Weights) -> None:
        """Apply one gradient update to each weight registered with the optimiser."""
        rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        bias_correction = (1 - 0.999**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for name, (first_moment, second_moment) in self._moments.items():
            gradient = gradients[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            self._weights[name] *= 1 - rate * self._decay
            self._weights[name] -= (
                rate * bias_correction * first_moment / (np.sqrt(second_moment) + 1e-5)
            )


class Scorer(Protocol):
    """A trained model, small enough to send to every task."""

    def score(self, texts: Texts) -> np.ndarray:
        """Return the probability of label 1 for each text."""


@dataclass(frozen=True)
class ConstantScorer:
    """A fallback model for samples that do not contain both classes."""

    value: float

    def score(self, texts: Texts) -> np.ndarray:
        """Return the same probability for each text."""
        return np.full(len(texts), self.value)


def fit_or_constant(
    sample: Sample, fit: Callable[[Sample], Scorer], unlabelled: float
) -> Scorer:
    """Fit a model if both classes were sampled. Otherwise predict the positive rate, or `unlabelled` without labels."""
    if len(set(sample.labels)) == 2:
        return fit(sample)
    labelled_count = sum(sample.totals.values())
    return ConstantScorer(
        sample.totals[1] / labelled_count if labelled_count else unlabelled
    )


def score_column(docs: DataFrame, model: Scorer) -> Column:
    """Return a column expression that scores `text` with the model."""
    return map_text_batches(
        docs.sparkSession,
        lambda texts: pa.array(model.score(texts), pa.float64()),
        "double",
    )


def score_documents(docs: DataFrame, model: Scorer) -> DataFrame:
    """Return `doc_id` and `score` for every row, including null or duplicate ids. Null text is treated as empty."""
    return docs.select("doc_id", score_column(docs, model).alias("score"))
