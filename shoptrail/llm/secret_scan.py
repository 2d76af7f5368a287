"""Secret detection and masking, with all rules compiled into a single automaton.

The automaton scans the text backward, reading each byte once, and marks every position where a match of any rule
starts. The cost of this pass is independent of the number of rules. Only the marked positions are then scanned forward
to find the end of their longest match.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from shoptrail.llm.arrays import to_list_array, to_struct_array
from shoptrail.llm.automata import compile_patterns
from shoptrail.llm.spans import replace_spans
from shoptrail.llm.texts import Texts, map_text_batches


@dataclass(frozen=True)
class Rule:
    """Matches a greedy `lead` prefix followed by `value`. Matches with a value shorter than `min_bytes` are dropped."""

    kind: str
    value: str
    min_bytes: int = 1
    lead: str = ""


BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        6,
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("github_token", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("stripe_key", r"[rs]k_live_[A-Za-z0-9]+", 32),
    Rule("google_key", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    Rule("bearer", r"[A-Za-z0-9+/_.=-]+", 20, r"Bearer +"),
    Rule("url_password", r"[^\s:/@]+@", 4, r"://[^\s:/@]+:"),
)

RULES = (*BASE_RULES, *FORMAT_RULES)

_WHOLE, _LEAD = 1, 2


class _RuleMatcher:
    """Matches a single rule by scanning forward from known start positions."""

    def __init__(self, rule: Rule):
        automaton = compile_patterns([f"({rule.lead})({rule.value})", rule.lead])
        self._classes = automaton.classes
        self._min_bytes = rule.min_bytes
        self._moves = automaton.moves.tolist()
        self._accepts = automaton.accepts.tolist()
        self._dead = next(
            state
            for state, transitions in enumerate(self._moves)
            if set(transitions) == {state}
        )

    def matches(self, data: bytes, starts: list[int]) -> Iterator[tuple[int, int, int]]:
        """Yield `(start, value_start, end)` for each leftmost non-overlapping match that meets the minimum length."""
        end = 0
        for start in starts:
            if start < end:
                continue
            state = 0
            position = start
            prefix_end = start
            value_start = start
            while state != self._dead:
                if self._accepts[state] & _WHOLE:
                    value_start, end = prefix_end, position
                if self._accepts[state] & _LEAD:
                    prefix_end = position
                state = self._moves[state][self._classes[data[position]]]
                position += 1
            if end - value_start >= self._min_bytes:
                yield start, value_start, end


class Scanner:
    """Scans texts for secrets using a compiled set of rules."""

    def __init__(self, rules: Sequence[Rule]):
        patterns = [f"({rule.lead})({rule.value})" for rule in rules]
        self.combined = compile_patterns(patterns, search=True, backward=True)
        self._followers = [_RuleMatcher(rule) for rule in rules]
        self._kinds = pa.array([rule.kind for rule in rules], pa.string())

    def scan(self, texts: Texts) -> pa.Array:
        """Return the list of secrets found in each text."""
        states = self.combined.run(texts.data[::-1])[::-1]
        starts = np.flatnonzero((self.combined.accepts != 0)[states])
        rule_masks = self.combined.accepts[states[starts]]
        matches = sorted(
            (start, rule_idx, value_start, end)
            for rule_idx, matcher in enumerate(self._followers)
            for start, value_start, end in matcher.matches(
                texts.data, starts[rule_masks >> rule_idx & 1 == 1].tolist()
            )
        )
        start, rule_idx, value_start, end = np.array(matches, np.int64).reshape(-1, 4).T
        secrets = to_struct_array(
            kind=self._kinds.take(rule_idx),
            start=texts.code_points(start),
            value_start=texts.code_points(value_start),
            end=texts.code_points(end),
        )
        return to_list_array(texts.owners(start), secrets, len(texts))


_get_scanner = lru_cache(maxsize=4)(Scanner)


def _secrets_column(docs: DataFrame, rules: Sequence[Rule]) -> Column:
    return_type = "array<struct<kind string, start long, value_start long, end long>>"
    return map_text_batches(
        docs.sparkSession, _get_scanner(tuple(rules)).scan, return_type
    )


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return `doc_id` and `secrets` for every row, including rows with null or duplicate ids.

    Each secret has a `kind` and the character offsets `start`, `value_start` and `end` (exclusive). Secrets are sorted
    by start, then by rule. Matches of the same rule never overlap, but matches of different rules may. A null text
    has no secrets.
    """
    return docs.select("doc_id", _secrets_column(docs, rules).alias("secrets"))


def mask_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret value in `text` with `mask`, merging overlapping values. A null text stays null."""
    return replace_spans(docs, _secrets_column(docs, rules), mask, start="value_start")
