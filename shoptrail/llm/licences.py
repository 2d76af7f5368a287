"""Detect licence notices with a paragraph classifier and confirm the predictions against templates.

A multinomial logistic regression over unigrams and bigrams classifies each paragraph as no licence, an unknown licence
or one of the known families. It is trained on synthetic notices generated from `licence_texts` and inserted into prose
sampled from the corpus. Held-out paragraphs calibrate its probabilities and the family confidence threshold. A family
is reported only if the paragraph also matches one of its templates. Otherwise the notice is reported as unknown,
provided that it contains at least one legal keyword.
"""

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm import licence_texts as wording
from shoptrail.llm.arrays import (
    to_list_array,
    group_indices,
    to_struct_array,
    sum_by_group,
)
from shoptrail.llm.licence_texts import FAMILIES, LicenceFamily
from shoptrail.llm.texts import (
    LETTERS_AND_DIGITS,
    TEXT_END,
    Texts,
    Words,
    map_text_batches,
)
from shoptrail.llm.training import Adam, SampleBound, sample_texts

UNKNOWN = "unknown"
PROSE_SAMPLE = SampleBound(rows=500, text_bytes=2 << 20)

# Minimum fraction of a template's bigrams that a paragraph must contain to confirm its family.
CONFIRMATION_THRESHOLD = 0.7
# A line of up to this many bytes that ends in a word or a comma is treated as hard-wrapped, not as a paragraph end.
WRAPPED_LINE_BYTES = 100

_NONE, _UNKNOWN, _FIRST_FAMILY = range(3)
_LEGAL_WORDS_PATTERN = re.compile("|".join(wording.LEGAL_WORDS), re.IGNORECASE)


def paragraph_starts(words: Words) -> np.ndarray:
    """Return the index of each paragraph's first word. Every line ends a paragraph unless it is hard-wrapped."""
    data = np.frombuffer(words.texts.data, np.uint8)
    breaks = np.flatnonzero((data == ord("\n")) | (data == TEXT_END))
    last_bytes = data[breaks - 1 - (data[breaks - 1] == ord("\r"))]
    mid_sentence = np.frombuffer(LETTERS_AND_DIGITS, bool)[last_bytes] | (
        last_bytes == ord(",")
    )
    is_wrapped = (
        mid_sentence
        & (data[breaks] != TEXT_END)
        & (np.diff(breaks, prepend=-1) <= WRAPPED_LINE_BYTES)
    )
    starts = np.unique(np.searchsorted(words.starts, np.append(0, breaks[~is_wrapped])))
    return starts[starts < len(words)]


class SparseRows(NamedTuple):
    """A sparse binary matrix with `count` rows, stored in sorted coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    count: int

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Return the product with a dense matrix."""
        return np.column_stack(
            [
                np.bincount(self.rows, column[self.columns], self.count)
                for column in matrix.T
            ]
        )

    def only(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index. The indices must be in ascending order."""
        mask = np.isin(self.rows, rows)
        return SparseRows(
            np.searchsorted(rows, self.rows[mask]), self.columns[mask], len(rows)
        )


class NGrams:
    """Unigram and bigram features over the licence vocabulary. All out-of-vocabulary words share one id."""

    def __init__(self, phrases: Sequence[str], notices: Sequence[str]):
        self.vocabulary = _tokenize_words(phrases).coded()[1]
        self.words = len(self.vocabulary) + 1
        _, first, second = self._pairs(
            words := _tokenize_words(notices), words.offsets[:-1]
        )
        seen = np.zeros((self.words, self.words), bool)
        seen[first, second] = True
        seen[0, 0] = False
        self._pair_columns = np.where(
            seen, self.words - 1 + seen.cumsum(dtype=np.int32).reshape(seen.shape), 0
        )
        self.size = self.words + int(seen.sum())

    def _pairs(
        self, words: Words, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = group_indices(np.diff(starts, append=len(words)))
        first = words.numbers_in(self.vocabulary)
        return (
            rows,
            first,
            np.where(np.diff(rows, append=-1) == 0, np.roll(first, -1), 0),
        )

    def of_paragraphs(self, words: Words, starts: np.ndarray) -> SparseRows:
        """Return the feature matrix of the paragraphs that start at the given word indices."""
        rows, first, second = self._pairs(words, starts)
        indices = [
            (rows * self.size + columns)[columns > 0]
            for columns in (first, self._pair_columns[first, second])
        ]
        return SparseRows(
            *np.divmod(np.unique_counts(np.concatenate(indices)).values, self.size),
            len(starts),
        )

    def of_templates(self, templates: Sequence[str]) -> np.ndarray:
        """Return one column per template, with equal weights summing to 1 on its bigrams (or on its only word)."""
        rows, first, second = self._pairs(
            words := _tokenize_words(templates), words.offsets[:-1]
        )
        weights = np.zeros((self.size, len(templates)), np.float32)
        weights[self._pair_columns[first, second][second > 0], rows[second > 0]] = 1
        is_single_word = words.counts[rows] == 1
        weights[first[is_single_word], rows[is_single_word]] = 1
        return weights / weights.sum(axis=0)


def _tokenize_words(strings: Sequence[str]) -> Words:
    return Words(Texts(pa.array(strings, pa.string())), LETTERS_AND_DIGITS)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LicenceModel:
    """The trained classifier and its templates. Model size depends only on the licence texts."""

    classes: pa.Array
    features: NGrams
    weights: np.ndarray
    bias: np.ndarray
    family_from: float
    templates: np.ndarray
    template_classes: np.ndarray

    def scan(self, texts: Texts) -> pa.Array:
        """Return the list of licence notices found in each text."""
        words = Words(texts, LETTERS_AND_DIGITS)
        starts = paragraph_starts(words)
        paragraph_features = self.features.of_paragraphs(words, starts)
        class_probs = _softmax(paragraph_features.times(self.weights) + self.bias)
        hits = np.flatnonzero(class_probs[:, _NONE] < 0.5)

        predicted = _UNKNOWN + class_probs[hits, _UNKNOWN:].argmax(axis=1)
        probability = class_probs[hits, predicted]
        containment = paragraph_features.only(hits).times(self.templates)
        similarity = (
            (containment * (self.template_classes == predicted[:, None]))
            .max(axis=1)
            .round(6)
        )
        is_confirmed = (probability >= self.family_from) & (
            similarity >= CONFIRMATION_THRESHOLD
        )
        should_report = is_confirmed | containment[
            :, self.template_classes == _UNKNOWN
        ].any(axis=1)
        start_byte = words.starts[starts[hits]]
        end_byte = words.ends[np.append(starts, len(words))[hits + 1] - 1]
        notices = to_struct_array(
            start=texts.code_points(start_byte),
            end=texts.code_points(end_byte),
            family=self.classes.take(np.where(is_confirmed, predicted, _UNKNOWN)),
            predicted=self.classes.take(predicted),
            probability=probability,
            similarity=similarity.astype(np.float64),
        )
        return to_list_array(
            texts.owners(start_byte[should_report]),
            notices.filter(should_report),
            len(texts),
        )


def _generate_notice(
    family: LicenceFamily, prose: Sequence[str], rng: random.Random
) -> str:
    """Generate a synthetic notice for a family: a passage with random words dropped, or a grant naming a licence."""
    filler_word = rng.choice(rng.choice(prose).split())
    if not family.names or family.passages and rng.random() < 0.35:
        words = rng.choice(family.passages).split()
        text = " ".join(word for word in words if len(words) < 8 or rng.random() < 0.9)
    else:
        name = rng.choice(family.names).replace("{}", filler_word) + rng.choice(
            wording.VERSIONS
        )
        text = rng.choice(wording.GRANTS).format(name)
    if rng.random() < 0.3:
        # Headers often say "All rights reserved" before granting a licence; the grant determines the label.
        rights_reserved = " All rights reserved." * (
            bool(family.names) and rng.random() < 0.5
        )
        text = f"{rng.choice(wording.COPYRIGHTS).format(filler_word)}{rights_reserved} {text}"
    return text.replace("icense ", "icence ") if rng.random() < 0.1 else text


def _generate_examples(
    families: Sequence[LicenceFamily],
    prose: Sequence[str],
    examples_per_class: int,
    rng: random.Random,
) -> Iterator[tuple[str, str, int]]:
    """Yield (paragraph, notice, label) examples. About half of the notices are embedded in prose."""
    for label, family in enumerate(
        [LicenceFamily(wording.OTHER_NAMES, wording.OTHER_TERMS), *families], _UNKNOWN
    ):
        for _ in range(examples_per_class):
            notice = _generate_notice(family, prose, rng)
            words = rng.choice(prose).split()[: rng.choice([0, 60])]
            words.insert(rng.randint(0, len(words)), notice)
            yield " ".join(words), notice, label
    for _ in range(8 * examples_per_class):
        words = rng.choice(
            rng.choice([prose, prose, prose, wording.HARD_NEGATIVES])
        ).split()
        yield " ".join(
            words[rng.randrange(len(words)) :][: rng.choice([2, 8, 60, 200])]
        ), "", _NONE


def _fit_softmax_regression(
    features: SparseRows, labels: np.ndarray, num_features: int, steps: int = 80
) -> tuple[np.ndarray, ...]:
    """Fit weights and bias by minimising cross-entropy with a small L2 penalty."""
    one_hot = np.eye(labels.max() + 1)[labels]
    params = {
        "weights": np.zeros((num_features, one_hot.shape[1])),
        "bias": np.log(one_hot.mean(axis=0)),
    }
    optimiser = Adam(params, steps, rate=0.4)
    for _ in range(steps):
        d_logits = (
            _softmax(features.times(params["weights"]) + params["bias"]) - one_hot
        ) / len(labels)
        d_weights = sum_by_group(
            features.columns, d_logits[features.rows], num_features
        )
        optimiser.step(
            {
                "weights": d_weights + 1e-4 * params["weights"],
                "bias": d_logits.sum(axis=0),
            }
        )
    return params["weights"], params["bias"]


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the temperature minimising held-out loss, and a family threshold that rejects 95% of unknown licences."""
    rows = np.arange(len(labels))
    temperature = min(
        np.geomspace(0.5, 4, 19),
        key=lambda t: -np.log(_softmax(logits / t)[rows, labels] + 1e-12).sum(),
    )
    false_family_probs = _softmax(logits[labels == _UNKNOWN] / temperature)[
        :, _FIRST_FAMILY:
    ].max(axis=1)
    return float(temperature), max(0.5, float(np.quantile(false_family_probs, 0.95)))


def fit_licence_model(
    texts: Sequence[str],
    families: Mapping[str, LicenceFamily] = FAMILIES,
    examples_per_class: int = 200,
    seed: int = 0,
) -> LicenceModel:
    """Train on synthetic notices for `families`, using the lines of `texts` without legal keywords as negatives."""
    lines = (line for text in texts for line in text.splitlines() if line.strip())
    prose = [
        *wording.HARD_NEGATIVES,
        *(line for line in lines if not _LEGAL_WORDS_PATTERN.search(line)),
    ]
    rng = random.Random(seed)
    known_families = list(families.values())
    paragraphs, notices, labels = zip(
        *_generate_examples(known_families, prose, examples_per_class, rng)
    )
    held_out, _, held_out_labels = zip(
        *_generate_examples(known_families, prose, examples_per_class // 4, rng)
    )

    templates = {
        (spelling, label): None
        for label, family in enumerate(
            [LicenceFamily(wording.LEGAL_WORDS), *known_families], _UNKNOWN
        )
        for template in (*family.names, *family.passages)
        for spelling in (template, re.sub(r"icense\b", "icence", template))
    }
    template_texts, template_classes = zip(*templates)
    phrases = (
        *wording.GRANTS,
        *wording.VERSIONS,
        *wording.COPYRIGHTS,
        *wording.OTHER_NAMES,
        *wording.OTHER_TERMS,
    )
    features = NGrams(
        [*template_texts, *phrases],
        [*template_texts, *notices, *wording.HARD_NEGATIVES],
    )

    def extract_features(strings: Sequence[str]) -> SparseRows:
        return features.of_paragraphs(
            words := _tokenize_words(strings), words.offsets[:-1]
        )

    weights, bias = _fit_softmax_regression(
        extract_features(paragraphs), np.array(labels), features.size
    )
    temperature, threshold = _calibrate(
        extract_features(held_out).times(weights) + bias, np.array(held_out_labels)
    )
    return LicenceModel(
        classes=pa.array(["none", UNKNOWN, *families]),
        features=features,
        weights=weights / temperature,
        bias=bias / temperature,
        family_from=threshold,
        templates=features.of_templates(template_texts),
        template_classes=np.array(template_classes),
    )


def train_licence_model(
    docs: DataFrame,
    families: Mapping[str, LicenceFamily] = FAMILIES,
    bound: SampleBound = PROSE_SAMPLE,
) -> LicenceModel:
    """Train a model for a corpus. It needs no labels, only a sample of ordinary prose limited by `bound`."""
    return fit_licence_model(sample_texts(docs, bound), families)


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Classify every paragraph and return `doc_id` and `notices` for every row, including null or duplicate ids.

    Each notice has its paragraph's `start` and `end` character offsets, a `family` (or "unknown"), the `predicted`
    class with its `probability`, and its `similarity` to that class's closest template. A null text has no notices.
    """
    fields = "start long, end long, family string, predicted string, probability double, similarity double"
    return docs.select(
        "doc_id",
        map_text_batches(
            docs.sparkSession, model.scan, f"array<struct<{fields}>>"
        ).alias("notices"),
    )
