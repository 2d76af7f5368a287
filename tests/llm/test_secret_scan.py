"""Test the secret scanner's automata against Python's `re` module. All keys and passwords here are fake."""

import hashlib
import random
import re

import pytest

from shoptrail.llm import queries
from shoptrail.llm.automata import compile_patterns
from shoptrail.llm.secret_scan import (
    BASE_RULES,
    RULES,
    Scanner,
    find_secrets,
    mask_secrets,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    make_text_batch,
    make_corpus_df,
    to_multiset,
    read_parquet_rows,
    with_clashing_columns,
)

PATTERNS = [
    "ab*c",
    "(a|bc)+",
    "(?i:ab)c?",
    "a{2,3}b",
    "[^a]{2}c",
    r"(ab|a)(bc|c)\.",
    "b{3,}",
    "a(b|)c{0}a",
    "c.*a",
]

# Maps each base secret kind to (pattern, capture group, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def plain_secrets(text):
    secrets = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def extract_spans(scan_results):
    return [
        [(secret["kind"], secret["start"], secret["end"]) for secret in secrets]
        for secrets in scan_results
    ]


@pytest.mark.parametrize("backward", [False, True])
def test_single_pass_matches_all_patterns_across_lanes(monkeypatch, backward):
    monkeypatch.setattr("shoptrail.llm.automata._LANE_BYTES", 4)
    automaton = compile_patterns(PATTERNS, search=True, backward=backward)
    rng = random.Random(1)
    for _ in range(150):
        text = "".join(rng.choices("aabbcA.\n", k=rng.randrange(30)))
        step = -1 if backward else 1
        accept_masks = automaton.accepts[automaton.run(text.encode()[::step])][::step]
        for pos, mask in enumerate(accept_masks):
            for pattern_index, pattern in enumerate(PATTERNS):
                expected = (
                    re.match(pattern, text[pos:])
                    if backward
                    else re.search(rf"({pattern})\Z", text[: pos + 1])
                )
                assert bool(mask >> pattern_index & 1) == bool(expected)


def test_automaton_is_minimal():
    # Four states track the matched prefix of "abb", plus one dead state for any other byte.
    assert (
        len(compile_patterns(["(a|b)*abb"]).moves)
        == len(compile_patterns(["(a*b*)*(abb|ab{2})"]).moves)
        == 5
    )


@pytest.mark.parametrize(
    "pattern", ["^a", r"a\b", "a+?", "(a", "a)", r"(a)\1", "(?=a)", "é"]
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern])


def test_spans_match_regex_reference_on_random_text():
    rng = random.Random(2)
    fragments = [
        "token",
        "PassWd",
        "password",
        "api_key",
        "apikey",
        "ſecret",
        "AKIA",
        "ABCD1234",
        "0123456789ab",
        "é😀",
    ]
    fragments += [*"=:=: '\"x.\n"]
    texts = [
        "token=token : abcdefg",
        "f" * 3000,
        *("".join(rng.choices(fragments, k=60)) for _ in range(2000)),
    ]
    actual = Scanner(BASE_RULES).scan(make_text_batch(texts)).to_pylist()
    assert extract_spans(actual) == list(map(plain_secrets, texts))
    assert {secret["kind"] for secrets in actual for secret in secrets} == set(
        REFERENCE_RULES
    )


def test_detects_full_span_of_known_key_formats():
    fake_secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTUFERS9VUA==\n-----END RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "X" * 36,
        "slack_token": "xoxb-" + "X" * 20,
        "stripe_key": "sk_live_" + "X" * 24,
        "google_key": "AIza" + "X" * 35,
        "web_token": "eyJXXXXXXXXX.eyJXXXXXXXXX.XXXXXXXXX",
        "bearer": "Bearer " + "X" * 20,
        "url_password": "://someone:made-up@",
    }
    actual = (
        Scanner(RULES)
        .scan(make_text_batch(f"é {secret} é" for secret in fake_secrets.values()))
        .to_pylist()
    )
    assert extract_spans(actual) == [
        [(kind, 2, 2 + len(secret))] for kind, secret in fake_secrets.items()
    ]


def test_report_matches_regex_reference_on_sample_corpus(spark, sample_corpus):
    expected = []
    for doc_id, text in read_parquet_rows(sample_corpus, "documents", "doc_id", "text"):
        secrets = plain_secrets(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in secrets
        )
        counts = [
            sum(secret[0] == kind for secret in secrets) for kind in REFERENCE_RULES
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert to_multiset(queries.secret_report(spark, sample_corpus)) == to_multiset(
        expected
    )


def test_masks_secrets_throughout_long_text_and_preserves_other_content(spark):
    filler = "é " * 200_000
    row_with_secrets = (0, f"{'ab' * 12} {filler}token = '{'0f' * 15}'.")
    masked_df = mask_secrets(
        with_clashing_columns(
            make_corpus_df(spark, [*EDGE_CASE_ROWS, row_with_secrets])
        )
    )
    actual = masked_df.collect()
    assert_preserves_columns(masked_df, actual)
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        [*EDGE_CASE_ROWS, (0, f"[SECRET] {filler}token = '[SECRET]'.")]
    )


def test_finds_no_secrets_in_edge_cases_or_empty_input(odd_docs, no_docs):
    actual = find_secrets(odd_docs).collect()
    assert to_multiset((row.doc_id, len(row.secrets)) for row in actual) == to_multiset(
        (doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert find_secrets(no_docs).collect() == []
