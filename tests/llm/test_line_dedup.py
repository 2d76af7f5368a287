import os
import random
from collections import Counter

import pytest

from shoptrail.llm import queries
from shoptrail.llm.line_dedup import remove_repeated_lines, report_repeated_lines
from shoptrail.llm.suffix_array import (
    compute_lcp,
    longest_repeats,
    rank_prefixes,
    suffix_array,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    make_corpus_df,
    to_multiset,
    generate_text,
    read_parquet_rows,
    with_clashing_columns,
)


def build_symbols_and_suffixes(spark, sequences):
    """Return the symbols DataFrame and a mapping from each position to its suffix."""
    suffixes = {
        1000 * n + i: sequence[i:]
        for n, sequence in enumerate(sequences)
        for i in range(len(sequence))
    }
    rows = [
        (pos, suffix[0], len(suffix), len(sequences[pos // 1000]))
        for pos, suffix in suffixes.items()
    ]
    return (
        make_corpus_df(spark, rows, "at long, symbol long, remaining long, size long"),
        suffixes,
    )


def common_prefix_length(a, b):
    return len(os.path.commonprefix([a, b]))


def brute_force_line_dedup(rows, min_chars, min_lines):
    """Deduplicate runs of lines by comparing each line-level suffix with every earlier suffix."""
    seen_suffixes = []
    deduped_texts = {}
    doc_frequency = Counter()
    for _, text in set(rows):
        doc_frequency.update({line.strip(" \t\r") for line in (text or "").split("\n")})
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = (text or "").split("\n")
        non_blank = [
            (line_no, line.strip(" \t\r"))
            for line_no, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        deleted = set()
        for start in range(len(non_blank)):
            suffix = [line for _, line in non_blank[start:]]
            run_length = max(
                (common_prefix_length(suffix, other) for other in seen_suffixes),
                default=0,
            )
            run = suffix[:run_length]
            num_chars = sum(map(len, run))
            num_words = len(" ".join(run).split())
            is_short_and_rare = (
                num_words <= 2
                and num_chars < 50
                and all(doc_frequency[line] < 20 for line in run)
            )
            if (
                run_length >= min_lines
                and num_chars >= min_chars
                and not is_short_and_rare
            ):
                deleted.update(
                    range(non_blank[start][0], non_blank[start + run_length - 1][0] + 1)
                )
            seen_suffixes.append(suffix)
        deduped_texts[doc_id, text] = text and "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in deleted
        )
    return [(doc_id, deduped_texts[doc_id, text]) for doc_id, text in rows]


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(1)
    symbols, suffixes = build_symbols_and_suffixes(
        spark, [tuple(rng.choices([0, 1], k=rng.randint(1, 8))) for _ in range(60)]
    )
    ranked = rank_prefixes(symbols)
    actual = sorted(
        compute_lcp(suffix_array(ranked), ranked).select("slot", "at", "lcp").collect()
    )
    sorted_suffixes = sorted(set(suffixes.values()))
    first_positions = {suffix: pos for pos, suffix in reversed(suffixes.items())}
    pairs = enumerate(zip([(), *sorted_suffixes], sorted_suffixes))
    assert actual == [
        (rank, first_positions[suffix], common_prefix_length(previous, suffix))
        for rank, (previous, suffix) in pairs
    ]


def test_finds_repeats_when_frequent_symbol_spans_blocks(spark):
    rng = random.Random(2)
    sequences = [
        tuple(rng.choices([0, 0, 0, 1, 2], k=rng.randint(1, 14))) for _ in range(90)
    ] + [(0,) * 15]
    symbols, suffixes = build_symbols_and_suffixes(spark, sequences)
    expected = {
        pos: max(
            (
                common_prefix_length(suffix, other)
                for start, other in suffixes.items()
                if start < pos
            ),
            default=0,
        )
        for pos, suffix in suffixes.items()
    }
    assert dict(longest_repeats(symbols, block_suffixes=9).collect()) == expected


def test_dedup_matches_brute_force_on_random_documents(spark):
    rng = random.Random(3)
    lines = [
        "",
        " ",
        "}",
        "Yes.",
        " Yes.\r",
        *(generate_text(rng, size) for size in (1, 1, 2, 2, 3, 4, 9)),
    ]
    rows = [
        (
            -i,
            "\n".join(
                rng.choices([*lines, generate_text(rng, 5)], k=rng.randint(1, 8))
            ),
        )
        for i in range(150)
    ]
    actual = report_repeated_lines(
        make_corpus_df(spark, rows), min_chars=20, min_lines=2
    ).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        brute_force_line_dedup(rows, 20, 2)
    )
    assert 30 < sum(bool(row.runs) for row in actual) < 120


def test_keeps_first_occurrences_and_short_lines_in_edge_cases(spark):
    passage = generate_text(random.Random(4), 51)
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"Yes.\n{passage}\nNo."),
        (21, f"Yes.\nNew.\n\n{passage}\n\nNo.\nEnd."),
        (None, passage),
    ]
    deduped_df = remove_repeated_lines(
        with_clashing_columns(make_corpus_df(spark, rows)), keep_emptied=False
    )
    actual = deduped_df.collect()
    assert_preserves_columns(deduped_df, actual)
    expected = [*(row for row in rows[:-2] if row[0] != 7), (21, "Yes.\nNew.\n\nEnd.")]
    assert to_multiset(row[:2] for row in actual) == to_multiset(expected)


def wrap_in_unique_lines(doc_id, *lines):
    return doc_id, "\n".join([f"Before {doc_id}.", *lines, f"After {doc_id}."])


def test_keeps_only_first_occurrence_of_frequent_short_line(spark):
    # Synthetic boilerplate footer.
    footer = "Sign up for our weekly offers."
    assert len(footer) == 30
    rows = [wrap_in_unique_lines(doc_id, footer) for doc_id in range(300)]
    actual = sorted(report_repeated_lines(make_corpus_df(spark, rows)).collect())
    assert actual == [
        (*rows[0], []),
        *((*wrap_in_unique_lines(doc_id), [(1, 1)]) for doc_id in range(1, 300)),
    ]


def test_only_short_rare_runs_are_exempt_from_dedup(spark):
    # Synthetic cases: (run of lines, number of documents containing it, whether duplicates are removed).
    cases = [
        ("All rights reserved.", 2, True),
        ("Home\n\nAbout\tus", 2, True),
        ("Thank  you.", 2, False),
        ("文" * 50, 2, True),
        ("文" * 49, 2, False),
        ("Advertisement", 20, True),
        ("Read more", 19, False),
    ]
    rows, expected = [], []
    for run, num_docs, should_remove in cases:
        for occurrence in range(num_docs):
            rows.append(wrap_in_unique_lines(len(rows), run))
            expected.append(
                wrap_in_unique_lines(len(expected))
                if should_remove and occurrence
                else rows[-1]
            )
    # In-document repeats and duplicate rows do not raise document frequency, and adjacent exempt runs are not merged.
    exempt_rows = [
        (100, "\n".join(f"Question {i}?\nYes." for i in range(25))),
        *[rows[-1]] * 2,
    ]
    exempt_rows.append(wrap_in_unique_lines(101, "Thank  you.", "Yes."))
    actual = remove_repeated_lines(
        make_corpus_df(spark, rows + exempt_rows), keep_emptied=False
    )
    assert to_multiset(actual) == to_multiset(expected + exempt_rows)


def test_empty_input_returns_empty_report(no_docs):
    assert report_repeated_lines(no_docs).collect() == []


@pytest.mark.exhaustive
def test_deduplicates_long_run_and_highly_repeated_line(spark):
    long_run = "\n".join(map(str, range(3000)))
    repeated_lines = "\n".join(["again"] * 3000)
    actual = remove_repeated_lines(
        make_corpus_df(
            spark,
            [(1, long_run), (2, f"First.\n{long_run}\nLast."), (3, repeated_lines)],
        )
    )
    assert to_multiset(actual) == to_multiset(
        [(1, long_run), (2, "First.\nLast."), (3, "again")]
    )


@pytest.mark.exhaustive
def test_report_matches_brute_force_on_smallest_sample_corpus(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    actual = queries.line_dedup_report(spark, source).select("doc_id", "text")
    assert to_multiset(actual) == to_multiset(
        brute_force_line_dedup(
            read_parquet_rows(source, "documents", "doc_id", "text"), 0, 1
        )
    )
