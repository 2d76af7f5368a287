"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Patterns are ASCII and may use literals, escapes, character classes, `.`, groups, `(?i:...)`, `|`, `?`, `*`, `+` and
`{m,n}` quantifiers. Anchors, lookarounds, lazy quantifiers and backreferences are rejected.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

from shoptrail.llm.texts import byte_set

# Patterns that need more DFA states than this are rejected, to limit the size of the automaton sent to each task.
MAX_STATES = 50_000
MAX_PATTERNS = 63

_LANE_BYTES = 512
_TOKEN = re.compile(
    r"\(\?i?:|\[\^?\]?(?:\\.|[^\]\\])*\]|\\x[0-9A-Fa-f]{2}|\\.|\{\d+(?:,\d*)?\}|.",
    re.DOTALL,
)
_REPEAT = re.compile(r"[?*+]|\{(\d+)(,?)(\d*)\}")
_UNSUPPORTED_TOKEN = re.compile(r"[$^?*+]|\\[AbBZ1-9]|\{\d.*|.*[^\x00-\x7F].*")


class _Fragment(NamedTuple):
    """A subexpression's first and last position sets, and whether it matches the empty string."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    optional: bool = True


class _PositionAutomaton:
    """Position (Glushkov) automaton with one state per byte set in the patterns, and a follow set for each state."""

    def __init__(self, patterns: Sequence[str], backward: bool):
        self.byte_sets: list[bytes] = []
        self.follow: dict[int, set[int]] = defaultdict(set)
        self._backward = backward
        self.patterns = [self._pattern(pattern) for pattern in patterns]

    def _pattern(self, pattern: str) -> _Fragment:
        self._tokens, self._at = [*_TOKEN.findall(pattern), ")"], 0
        fragment = self._group(any_case=False)
        if self._at != len(self._tokens):
            raise ValueError(f"unbalanced brackets in {pattern}")
        return fragment

    def _take(self) -> str:
        self._at += 1
        return self._peek(-1)

    def _peek(self, offset: int = 0) -> str:
        return self._tokens[min(self._at + offset, len(self._tokens) - 1)]

    def _group(self, any_case: bool) -> _Fragment:
        fragment = _Fragment()
        while self._peek() not in ("|", ")"):
            next_fragment = self._repeated(any_case)
            fragment = (
                self._then(next_fragment, fragment)
                if self._backward
                else self._then(fragment, next_fragment)
            )
        if self._take() == ")":
            return fragment
        other = self._group(any_case)
        return _Fragment(
            fragment.first | other.first,
            fragment.last | other.last,
            fragment.optional or other.optional,
        )

    def _atom(self, token_index: int, any_case: bool) -> _Fragment:
        self._at = token_index
        token = self._take()
        if token.startswith("("):
            return self._group(any_case or "i" in token)
        if _UNSUPPORTED_TOKEN.fullmatch(token):
            raise ValueError(
                f"{token} cannot be used there in {''.join(self._tokens[:-1])}"
            )
        self.byte_sets.append(byte_set(("(?i)" * any_case + token).encode()))
        position = frozenset([len(self.byte_sets) - 1])
        return _Fragment(position, position, False)

    def _repeated(self, any_case: bool) -> _Fragment:
        token_index = self._at
        copies = [self._atom(token_index, any_case)]
        if not (quantifier := _REPEAT.fullmatch(self._peek())):
            return copies[0]
        min_count = int(quantifier[1] or quantifier[0] == "+")
        copies += [
            self._atom(token_index, any_case)
            for _ in range(1, int(quantifier[3] or min_count))
        ]
        self._take()
        if quantifier[0] in "*+" or quantifier[0].endswith(",}"):
            self._then(copies[-1], copies[-1])
        elif quantifier[0] != "?" and int(quantifier[3] or min_count) == 0:
            return _Fragment()
        return reduce(
            self._then,
            [
                *copies[:min_count],
                *[copy._replace(optional=True) for copy in copies[min_count:]],
            ],
        )

    def _then(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        for position in head.last:
            self.follow[position] |= tail.first
        return _Fragment(
            head.first | tail.first if head.optional else head.first,
            head.last | tail.last if tail.optional else tail.last,
            head.optional and tail.optional,
        )


@dataclass(frozen=True)
class Automaton:
    """DFA with start state 0 and transitions `moves[state, classes[byte]]`.

    Bit i of `accepts[state]` is set if the state accepts pattern i.
    """

    classes: bytes
    moves: np.ndarray
    accepts: np.ndarray

    def minimised(self) -> "Automaton":
        """Return the minimal DFA, merging equivalent states by partition refinement."""
        signature, num_groups = self.accepts[:, None], 0
        while True:
            _, representatives, group_ids = np.unique(
                signature, axis=0, return_index=True, return_inverse=True
            )
            if len(representatives) == num_groups:
                break
            num_groups = len(representatives)
            signature = np.column_stack([group_ids, group_ids.ravel()[self.moves]])
        retained_states = np.sort(representatives)
        new_state_ids = np.searchsorted(retained_states, representatives)[
            group_ids.ravel()
        ].astype(np.int32)
        return Automaton(
            self.classes,
            new_state_ids[self.moves[retained_states]],
            self.accepts[retained_states],
        )

    def run(self, data: bytes) -> np.ndarray:
        """Return the state after every byte.

        The input is split into lanes that are scanned in lockstep, each from state 0. Each lane's final state is then
        propagated into the next lane until it converges with the states computed there, usually within a few bytes.
        """
        num_lanes = -(-len(data) // _LANE_BYTES)
        classes = np.frombuffer(
            data.translate(self.classes).ljust(num_lanes * _LANE_BYTES, b"\0"), np.uint8
        )
        transitions = self.moves.ravel()
        num_classes = self.moves.shape[1]
        lane_states = np.empty((_LANE_BYTES, num_lanes), np.int32)
        state = np.zeros(num_lanes, np.int32)
        for step, column in enumerate(classes.reshape(num_lanes, _LANE_BYTES).T.copy()):
            state = lane_states[step] = transitions.take(state * num_classes + column)
        states = lane_states.T.ravel()[: len(data)]

        boundaries = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        while len(boundaries):
            propagated = self.moves[states[boundaries - 1], classes[boundaries]]
            changed = propagated != states[boundaries]
            states[boundaries] = propagated
            boundaries = boundaries[changed & (boundaries + 1 < len(data))] + 1
        return states


def compile_patterns(
    patterns: Sequence[str], search: bool = False, backward: bool = False
) -> Automaton:
    """Build the minimal DFA for all patterns by subset construction. Empty matches are not reported.

    With `search`, matches are unanchored and may start at any byte. With `backward`, the automaton expects the input
    bytes in reverse order.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"an automaton takes at most {MAX_PATTERNS} patterns")
    nfa = _PositionAutomaton(patterns, backward)
    membership = np.frombuffer(b"".join([*nfa.byte_sets, bytes(256)]), bool).reshape(
        -1, 256
    )
    class_membership, classes = np.unique(membership.T, axis=0, return_inverse=True)
    positions_by_class = [
        frozenset(np.flatnonzero(row).tolist()) for row in class_membership
    ]
    first_positions = frozenset().union(*[fragment.first for fragment in nfa.patterns])

    start_subset = frozenset() if search else frozenset([-1])
    subsets = [start_subset]
    state_ids = {start_subset: 0}
    transitions = []
    for subset in subsets:
        reachable = first_positions if search or subset == start_subset else frozenset()
        reachable = reachable.union(*[nfa.follow[position] for position in subset])
        targets = [
            reachable & class_positions for class_positions in positions_by_class
        ]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the patterns need more than {MAX_STATES} states; use fewer counted repeats"
            )
        transitions.append([state_ids[target] for target in targets])

    accepts = [
        sum(
            1 << bit
            for bit, fragment in enumerate(nfa.patterns)
            if fragment.last & state
        )
        for state in subsets
    ]
    return Automaton(
        classes.astype(np.uint8).tobytes(),
        np.array(transitions),
        np.array(accepts, np.int64),
    ).minimised()
