"""Compile regular expressions into one minimal deterministic finite automaton (DFA) over bytes."""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

_LANE_BYTES = 256


class Automaton(NamedTuple):
    """A DFA with start state 0. From state `s`, byte `b` leads to `transitions[s, classes[b]]`.

    Bit `i` of `accepts[s]` is set if the bytes read so far match pattern `i`.
    """

    classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray

    def scan(self, data: bytes) -> np.ndarray:
        """Return the bitmask of accepted patterns after each byte.

        The data is split into lanes that are scanned in lockstep from the start state. Each lane is
        then rescanned from the previous lane's final state until its states converge with the
        earlier pass, which usually takes a few bytes.
        """
        n_lanes = len(data) // _LANE_BYTES + 1
        n_classes = self.transitions.shape[1]
        padded = data.translate(self.classes).ljust(n_lanes * _LANE_BYTES, b"\0")
        symbols = np.frombuffer(padded, np.uint8).reshape(n_lanes, _LANE_BYTES).T.copy()
        # Represent each state by its row offset in the flattened transition table.
        table = (self.transitions * n_classes).ravel()
        states = np.empty(symbols.shape, np.int32)
        state = np.zeros(n_lanes, np.int32)
        for step, column in enumerate(symbols):
            state = states[step] = table.take(state + column)
        lanes = np.arange(n_lanes)
        while len(lanes):
            lanes, state = lanes[lanes < n_lanes - 1] + 1, state[lanes < n_lanes - 1]
            for step, column in enumerate(symbols):
                state = table.take(state + column[lanes])
                changed = state != states[step, lanes]
                lanes, state = lanes[changed], state[changed]
                if not len(lanes):
                    break
                states[step, lanes] = state
        return self.accepts.repeat(n_classes).take(states).T.ravel()[: len(data)]

    def match_ends(self, data: bytes, start: int) -> Iterator[int]:
        """Yield the end offsets of matches that begin at `start`, in ascending order."""
        state = 0
        for offset in range(start, len(data) + 1):
            if self.accepts[state]:
                yield offset
            if (
                offset == len(data)
                or (state := self.transitions[state, self.classes[data[offset]]]) < 0
            ):
                return


class _Fragment(NamedTuple):
    """Whether a subpattern matches the empty string, plus bitsets of its first/last positions."""

    optional: bool = True
    first: int = 0
    last: int = 0


class _GlushkovNfa:
    """A Glushkov NFA, with one state per byte-consuming position in the patterns."""

    def __init__(self, reverse: bool):
        self.reads: list[list[bool]] = []
        self.follow: list[int] = []
        self._order = reversed if reverse else iter

    def sequence(self, nodes: _parser.SubPattern, flags: int) -> _Fragment:
        fragments = [self._node(nodes, index, flags) for index in range(len(nodes))]
        return reduce(self._concatenate, self._order(fragments), _Fragment())

    def _node(self, nodes: _parser.SubPattern, index: int, flags: int) -> _Fragment:
        opcode, argument = nodes[index]
        match str(opcode), argument:
            case "LITERAL" | "NOT_LITERAL" | "IN" | "ANY", _:
                byte_pattern = _compiler.compile(nodes[index : index + 1], flags)
                self.reads.append(
                    [bool(byte_pattern.match(bytes([byte]))) for byte in range(256)]
                )
                self.follow.append(0)
                return _Fragment(
                    False, 1 << len(self.follow) - 1, 1 << len(self.follow) - 1
                )
            case "SUBPATTERN", (_, added_flags, removed_flags, subpattern):
                return self.sequence(subpattern, (flags | added_flags) & ~removed_flags)
            case "BRANCH", (_, branches):
                fragments = [self.sequence(branch, flags) for branch in branches]
                return _Fragment(
                    *(reduce(or_, field) for field in zip(*fragments, strict=True))
                )
            case "MAX_REPEAT", (min_count, max_count, subpattern):
                unbounded = max_count == _parser.MAXREPEAT
                fragments = [
                    self.sequence(subpattern, flags)
                    for _ in range(min_count + 1 if unbounded else max_count)
                ]
                if unbounded:
                    self._concatenate(fragments[-1], fragments[-1])
                fragments[min_count:] = [
                    fragment._replace(optional=True)
                    for fragment in fragments[min_count:]
                ]
                return reduce(self._concatenate, fragments, _Fragment())
        raise ValueError(f"a finite automaton can't express {str(opcode).lower()}")

    def _concatenate(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in _iter_set_bits(left.last):
            self.follow[position] |= right.first
        return _Fragment(
            left.optional and right.optional,
            left.first | (right.first if left.optional else 0),
            right.last | (left.last if right.optional else 0),
        )


def compile_anchored_dfa(pattern: str) -> Automaton:
    """Compile an ASCII pattern into an anchored DFA. A transition to -1 marks a dead state."""
    dfa = _minimize(_determinize([pattern], search_backwards=False))
    transitions = dfa.transitions
    states = np.arange(len(dfa.accepts))
    is_dead = (transitions == states[:, None]).all(axis=1) & (dfa.accepts == 0)
    return dfa._replace(transitions=np.where(is_dead[transitions], -1, transitions))


def compile_reverse_search_dfa(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans in reverse and reports the patterns matching from each byte."""
    if len(patterns) > 64:
        raise ValueError("one automaton holds at most 64 patterns")
    return _minimize(_determinize(patterns, search_backwards=True))


def _determinize(patterns: Sequence[str], search_backwards: bool) -> Automaton:
    """Build a DFA by subset construction. Each state is (possible next positions, accept mask)."""
    nfa = _GlushkovNfa(search_backwards)
    trees = [_parser.parse(pattern.encode("ascii")) for pattern in patterns]
    fragments = [nfa.sequence(tree, tree.state.flags) for tree in trees]
    byte_matches = np.array([*nfa.reads, [False] * 256])
    class_matches, classes = np.unique(byte_matches, axis=1, return_inverse=True)
    class_masks = [
        sum(1 << int(pos) for pos in np.flatnonzero(column))
        for column in class_matches.T
    ]

    first = reduce(or_, (fragment.first for fragment in fragments), 0)
    start = (
        first,
        sum(fragment.optional << bit for bit, fragment in enumerate(fragments)),
    )
    restart = start if search_backwards else (0, 0)
    states = [start]
    state_ids = {start: 0}
    transitions = []
    for reachable, _ in states:
        transitions.append([])
        for matched in (reachable & class_mask for class_mask in class_masks):
            next_positions = reduce(
                or_, (nfa.follow[pos] for pos in _iter_set_bits(matched)), restart[0]
            )
            accept_mask = sum(
                bool(matched & fragment.last) << bit
                for bit, fragment in enumerate(fragments)
            )
            if (state := (next_positions, accept_mask | restart[1])) not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            transitions[-1].append(state_ids[state])
    accepts = np.array(
        [mask for _, mask in states], np.min_scalar_type((1 << len(fragments)) - 1)
    )
    return Automaton(
        bytes(classes.ravel().tolist()), np.array(transitions, np.int32), accepts
    )


def _minimize(dfa: Automaton) -> Automaton:
    """Minimise a DFA with Moore's algorithm: split blocks until their states are equivalent."""
    block_ids = np.unique(dfa.accepts, return_inverse=True)[1]
    n_blocks = 0
    while block_ids.max() + 1 > n_blocks:
        n_blocks, signature_ids = block_ids.max() + 1, {}
        signatures = np.column_stack([block_ids, block_ids[dfa.transitions]])
        block_ids = np.array(
            [
                signature_ids.setdefault(row.tobytes(), len(signature_ids))
                for row in signatures
            ]
        )
    representatives = np.unique(block_ids, return_index=True)[1]
    transitions = block_ids[dfa.transitions[representatives]].astype(np.int32)
    return Automaton(dfa.classes, transitions, dfa.accepts[representatives])


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (highest_bit := bits.bit_length() - 1)
        bits ^= 1 << highest_bit
