import random
import re

import pyarrow as pa
import pytest

from shoptrail.llm.decontamination import (
    WindowSet,
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    make_text_batch,
    make_corpus_df,
    to_multiset,
    with_clashing_columns,
)
from tests.support import get_final_plan

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text):
    return [
        word.encode().lower()
        for word in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def brute_force_contamination(text, items, ngram_size):
    """Return the word count, the positions of contaminated words, and the IDs of the matching benchmark items."""
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        size = min(ngram_size, len(item_words))
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if size
        ]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + size] in ngrams
        ):
            hit_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    return len(words), hit_positions, sorted(matched_ids - {None})


def generate_delimited_text(rng, word_limit):
    words = rng.choices(
        ["a", "A", "b", "c", "é", "É", "7"], k=rng.randrange(word_limit)
    )
    return "".join(word + rng.choice([" ", "-", "_", ".\n"]) for word in words)


@pytest.mark.parametrize("window", [1, 3, 5])
def test_ngram_scan_matches_brute_force(window):
    rng = random.Random(window)
    for _ in range(20):
        items = [
            (rng.choice([None, 1, 2, 3, 10]), generate_delimited_text(rng, 9))
            for _ in range(rng.randrange(6))
        ]
        texts = [None, "", *(generate_delimited_text(rng, 40) for _ in range(50))]
        item_ids, item_texts = ([item[field] for item in items] for field in (0, 1))
        ngram_index = WindowSet(
            pa.array(item_ids, pa.int64()), pa.array(item_texts, pa.string()), window
        )
        for text, actual in zip(
            texts, ngram_index.scan(make_text_batch(texts)).to_pylist()
        ):
            word_count, hit_positions, matched_ids = brute_force_contamination(
                text, items, window
            )
            span_positions = [
                pos
                for span in actual["spans"]
                for pos in range(span["first_word"], span["end_word"])
            ]
            assert (actual["n_words"], span_positions, sorted(actual["items"])) == (
                word_count,
                sorted(hit_positions),
                matched_ids,
            )
            for first_word, end_word, start, end in map(dict.values, actual["spans"]):
                assert (
                    split_words(text[start:end])
                    == split_words(text)[first_word:end_word]
                )
        assert ngram_index.scan(make_text_batch(["", "q"])).field(
            "n_words"
        ).to_pylist() == [0, 1]


@pytest.mark.parametrize("part_bytes", [10**6, 120])
def test_edge_cases_match_brute_force_with_whole_or_chunked_benchmark(
    spark, part_bytes
):
    long_doc_words = EDGE_CASE_ROWS[-1][1].split()
    suffixes = [" ".join(long_doc_words[-size:]) for size in (6, 7, 9)]
    items = [
        *enumerate(suffixes),
        (0, suffixes[0]),
        (None, "ONE"),
        (7, None),
        (8, "?!"),
        (9, "中文 😀"),
    ]
    docs = with_clashing_columns(make_corpus_df(spark, EDGE_CASE_ROWS))
    actual = find_contamination(
        docs, make_corpus_df(spark, items, ITEMS_SCHEMA), 5, part_bytes
    ).collect()
    expected = (
        (doc_id, *brute_force_contamination(text, items, 5))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert to_multiset(
        (row.doc_id, row.n_words, row.n_hit, *row.item_ids) for row in actual
    ) == to_multiset(
        (doc_id, word_count, len(hit_positions), *matched_ids)
        for doc_id, word_count, hit_positions, matched_ids in expected
    )


def test_removes_contaminated_documents_or_spans_without_shuffle(spark):
    docs = with_clashing_columns(
        make_corpus_df(
            spark, [*EDGE_CASE_ROWS, (0, "Né: WHAT is two,\nplus two? Four.")]
        )
    )
    benchmark = make_corpus_df(spark, [(1, "What is two plus two")], ITEMS_SCHEMA)
    for decontaminate, modified_rows in [
        (drop_contaminated, []),
        (cut_contamination, [(0, "Né: ? Four.")]),
    ]:
        actual = (clean_df := decontaminate(docs, benchmark)).collect()
        assert_preserves_columns(clean_df, actual)
        assert to_multiset(row[:2] for row in actual) == to_multiset(
            [*EDGE_CASE_ROWS, *modified_rows]
        )
        assert "Exchange" not in get_final_plan(clean_df)


def test_handles_empty_corpus_or_benchmark(spark, odd_docs, no_docs):
    benchmark = make_corpus_df(spark, [(1, "one")], ITEMS_SCHEMA)
    assert find_contamination(no_docs, benchmark).collect() == []
    assert drop_contaminated(odd_docs, benchmark.limit(0)).count() == len(
        EDGE_CASE_ROWS
    )
