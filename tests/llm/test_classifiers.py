"""Tests for the quality and toxicity classifiers. The insults and spam text here are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from shoptrail.llm import queries, recurrent
from shoptrail.llm.quality import (
    PassageAttention,
    fit_passage_attention,
    filter_by_quality,
    passage_features,
    train_quality,
)
from shoptrail.llm.texts import LETTERS_AND_DIGITS, Words
from shoptrail.llm.toxicity import (
    WINDOW_WORDS,
    ContextCounts,
    split_into_windows,
    fit_window_reader,
    train_toxicity,
)
from shoptrail.llm.training import (
    ConstantScorer,
    Sample,
    SampleBound,
    draw_sample,
    score_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    make_text_batch,
    make_corpus_df,
    generate_text,
    read_parquet_rows,
)

LABELS_SCHEMA = "doc_id long, label long"


def make_sample(negatives, positives):
    labels = np.repeat([0, 1], [len(negatives), len(positives)])
    return Sample(
        pa.array([*negatives, *positives]),
        labels,
        {0: len(negatives), 1: len(positives)},
    )


@pytest.fixture(scope="module")
def quality_model():
    rng = random.Random(1)
    spam_texts = [
        f"{generate_text(rng, 64 * rng.randrange(4))} {'BUY!!! ' * 64}{generate_text(rng, 64)}"
        for _ in range(60)
    ]
    return fit_passage_attention(
        make_sample(
            spam_texts, [generate_text(rng, rng.randrange(300)) for _ in range(60)]
        ),
        steps=150,
    )


@pytest.fixture(scope="module")
def toxicity_model():
    rng = random.Random(2)

    def generate_text_containing(word):
        return f"{generate_text(rng, rng.randrange(70))} {word} {generate_text(rng, rng.randrange(70))}"

    toxic_texts = [
        generate_text_containing("grumblef" + rng.choice(["ool", "ace", "ink"]))
        for _ in range(60)
    ]
    return fit_window_reader(
        make_sample([generate_text_containing("") for _ in range(120)], toxic_texts),
        steps=80,
    )


def assert_gradients(weights, gradients, loss_fn):
    """Check each gradient against a central finite difference of the loss along a random direction."""
    for name, value in weights.items():
        direction = np.random.default_rng(0).normal(size=value.shape)
        loss_plus, loss_minus = (
            loss_fn({**weights, name: value + step * direction})
            for step in (1e-6, -1e-6)
        )
        assert (gradients[name] * direction).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2e-6, rel=1e-4
        ), name


def test_rnn_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: value.astype(float)
        for name, value in recurrent.initial_weights(3, 4, rng).items()
    }
    weights["sequences"], d_logits = rng.normal(size=(6, 3, 5)), rng.normal(size=5)
    gradients, d_sequences = recurrent.backward(
        weights, recurrent.forward(weights, weights["sequences"]), d_logits
    )
    assert_gradients(
        weights,
        {**gradients, "sequences": d_sequences},
        lambda perturbed: recurrent.forward(perturbed, perturbed["sequences"]).logits
        @ d_logits,
    )


def test_gated_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    weights = {
        name: value.astype(float)
        for name, value in PassageAttention.untrained(5, rng).weights.items()
    }
    features = rng.normal(size=(9, 5))
    passage_counts = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])

    def compute_loss(perturbed):
        logits = PassageAttention(perturbed).forward(features, passage_counts)[0]
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    assert_gradients(
        weights,
        PassageAttention(weights).gradients(features, passage_counts, labels),
        compute_loss,
    )


def test_spam_passage_gets_highest_attention_weight(quality_model):
    rng = random.Random(3)
    spam_text = f"{generate_text(rng, 64 * 5)} {'BUY!!! ' * 64}"
    assert (
        quality_model.forward(*passage_features(make_text_batch([spam_text])))[
            1
        ].argmax()
        == 5
    )
    assert (
        quality_model.score(make_text_batch([spam_text, generate_text(rng, 64 * 6)]))
        > 0.3
    ).tolist() == [False, True]


def test_windows_overlap_and_cover_all_words():
    words = Words(
        make_text_batch(["w " * size for size in (0, 3, WINDOW_WORDS, 200)]),
        LETTERS_AND_DIGITS,
    )
    windows, window_counts = split_into_windows(words.counts, np.arange(len(words)), -1)
    assert window_counts.tolist() == [1, 1, 1, 4] and set(windows.ravel()) == set(
        range(-1, len(words))
    )
    assert (windows[4:, 0] < windows[3:-1, -1]).all()


def test_known_and_unseen_insults_at_end_of_long_text_raise_score(toxicity_model):
    clean_text = generate_text(random.Random(4), 20_000)
    scores = toxicity_model.score(
        make_text_batch(
            [
                clean_text,
                "",
                f"{clean_text} Grumblefool!",
                f"{clean_text} grumblefisted",
            ]
        )
    )
    assert scores[:2].max() < 0.3 < scores[2] and scores[3] > 3 * scores[0]


def test_boilerplate_words_do_not_become_toxicity_markers():
    rng = random.Random(5)
    toxic_texts = [
        f"{generate_text(rng, 20)} grumblefool {generate_text(rng, 20)} please join our newsletter today"
        for _ in range(12)
    ]
    context_counts = ContextCounts(
        make_sample(
            [
                f"{generate_text(rng, 40)} our" if i == 0 else generate_text(rng, 40)
                for i in range(100)
            ],
            toxic_texts,
        )
    )
    marker_scores = dict(
        zip(context_counts.vocabulary.to_pylist(), context_counts.leanings.words[1, 1:])
    )
    assert (
        marker_scores[b"grumblefool"] > 0.99
        and marker_scores[b"our"] < 0.01
        and b"newsletter" not in marker_scores
    )


def test_training_features_do_not_leak_own_label():
    rng = random.Random(6)
    context_counts = ContextCounts(
        make_sample(
            [generate_text(rng, 40) for _ in range(20)],
            [generate_text(rng, 40), "zzqa zzqb zzqa zzqc zzqa"],
        )
    )
    spellings, windows, _ = context_counts.as_unseen(np.array([21]))
    word_features, padding_features = np.split(
        spellings.evidence[:, windows[0, :6]], [5], axis=1
    )
    assert (
        b"zzqa" in context_counts.vocabulary.to_pylist()
        and np.allclose(word_features, padding_features)
        and not spellings.numbers.any()
    )


@pytest.mark.parametrize("name", ["quality_model", "toxicity_model"])
def test_batch_scores_match_individual_scores_on_edge_cases(
    request, odd_docs, no_docs, name
):
    model = request.getfixturevalue(name)
    actual = score_documents(odd_docs, model).collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    expected = [
        model.score(make_text_batch([text or ""]))[0] for _, text in EDGE_CASE_ROWS
    ]
    assert [row.score for row in actual] == pytest.approx(expected, abs=1e-4) and all(
        0 <= score <= 1 for score in expected
    )
    assert score_documents(no_docs, model).collect() == []


def test_quality_filter_drops_spam_and_preserves_other_rows(odd_docs, quality_model):
    docs_with_spam = odd_docs.withColumn(
        "text", expr("if(doc_id = 6, repeat('BUY!!! ', 64), text)")
    ).filter("doc_id >= 6")
    actual = (filtered_df := filter_by_quality(docs_with_spam, quality_model)).collect()
    assert_preserves_columns(filtered_df, actual)
    assert [row.doc_id for row in actual] == [7, 8, 8, 2**40]


def test_sample_is_bounded_and_independent_of_partitioning_and_duplicates(spark):
    docs = spark.range(600).selectExpr(
        "id AS doc_id", "lpad(id, if(id < 100, 100, 5), '.') AS text"
    )
    labels = spark.range(700).selectExpr(
        "id AS doc_id", "if(id = 599, NULL, int(id < 100)) AS label"
    )
    baseline, repartitioned = (
        draw_sample(df, labels, SampleBound(50, 2000))
        for df in (docs, docs.union(docs).repartition(3))
    )
    assert baseline.totals == repartitioned.totals == {0: 499, 1: 100}
    assert (
        np.bincount(baseline.labels).tolist() == [50, 20]
        and baseline.texts == repartitioned.texts
    )


def test_training_without_both_classes_returns_constant_scorer(spark, odd_docs):
    labels = make_corpus_df(
        spark, [(4, 0), (4, 0), (5, None), (None, 1), (999, 1)], LABELS_SCHEMA
    )
    assert (
        train_quality(odd_docs, labels)
        == train_toxicity(odd_docs, labels.limit(0))
        == ConstantScorer(0)
    )


def test_training_handles_blank_texts():
    for fit in (fit_passage_attention, fit_window_reader):
        assert (
            0
            < fit(make_sample([""], [" "]), steps=2).score(make_text_batch(["word"]))[0]
            < 1
        )


@pytest.mark.parametrize(
    ("query", "label", "least_accuracy", "least_recall"),
    [
        (queries.quality_scores, "quality", 0.99, 0.99),
        (queries.toxicity_scores, "toxic", 0.96, 0.8),
    ],
    ids=["quality", "toxicity"],
)
def test_held_out_accuracy(
    spark, large_corpus, monkeypatch, query, label, least_accuracy, least_recall
):
    training_ids = set()

    def draw_sample_spy(docs, labels, bound):
        training_ids.update(row.doc_id for row in labels.collect())
        return draw_sample(docs, labels, bound)

    for module in ("quality", "toxicity"):
        monkeypatch.setattr(f"shoptrail.llm.{module}.draw_sample", draw_sample_spy)
    scored_rows, (num_folds, held_out_fold) = (
        query(spark, large_corpus).collect(),
        queries.HELD_OUT_FOLDS[label],
    )
    assert all(
        row.held_out
        == (zlib.crc32(str(row.doc_id).encode()) % num_folds == held_out_fold)
        for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    assert training_ids and not training_ids & {
        row.doc_id for row in scored_rows if row.held_out
    }

    true_labels = dict(read_parquet_rows(large_corpus, "labels", "doc_id", label))
    y_true, y_pred = np.array(
        [
            (true_labels[r.doc_id], r.predicted)
            for r in scored_rows
            if r.held_out and r.doc_id in true_labels
        ]
    ).T
    assert (y_true == y_pred).mean() >= least_accuracy and y_pred[
        y_true == 1
    ].mean() >= least_recall
