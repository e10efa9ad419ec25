"""Byte-pair encoding (BPE) as a finite-state transducer from bytes to token ids.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent
pair (Berglund and van der Merwe, 2023). A nondeterministic transducer can therefore propose token
boundaries and validate each token against the previous one. It is determinised lazily by subset
construction, building only the states that the input reaches. A token is emitted as soon as all
remaining hypotheses agree on it, with a lookahead bounded by the vocabulary.
"""

from __future__ import annotations

import base64
import math
from array import array
from collections.abc import Mapping

import numpy as np

from quadrangle.llm.common.arrays import concat_ranges, segment_sums

# A candidate tokenisation: the tokens not yet emitted and the bytes of the current partial token.
Hypothesis = tuple[tuple[int, ...], bytes]
State = tuple[Hypothesis, ...]
START_STATE: State = (((), b""),)
END_OF_PRETOKEN = 256

MAX_TRANSITIONS = 400_000
MIN_LOCKSTEP_PRETOKENS = 8


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file with one base64-encoded token and its rank per line."""
    fields = content.split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }


def compile_merges(ranks: Mapping[bytes, int]) -> dict[tuple[int, int], int]:
    """Build the pair-to-token merge table by encoding each token with lower-ranked tokens."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    merges = {}
    for token, rank in ranks.items():
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            pair_ranks = [ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            if (min_rank := min(pair_ranks)) > rank:
                raise ValueError(
                    f"token {token!r} is no merge of two tokens ranked before it"
                )
            i = pair_ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            merges[ranks[parts[0]], ranks[parts[1]]] = rank
    return merges


class NondeterministicTransducer:
    """Nondeterministic transducer for a vocabulary, advancing all hypotheses at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._merges = compile_merges(ranks)
        self._parts = {token: parts for parts, token in self._merges.items()}
        self._prefixes = {
            token[:size] for token in ranks for size in range(1, len(token))
        }

    def step(self, state: State, symbol: int) -> tuple[State, tuple[int, ...]]:
        """Return the next state and output. A state's last hypothesis ends on a token boundary."""
        if symbol == END_OF_PRETOKEN:
            return START_STATE, state[-1][0]
        hypotheses, completed = [], None
        for tokens, partial_token in state:
            partial_token += bytes([symbol])
            if partial_token in self._prefixes:
                hypotheses.append((tokens, partial_token))
            if (
                completed is None
                and (token := self.ranks.get(partial_token)) is not None
            ):
                if not tokens or self._may_follow(tokens[-1], token):
                    completed = (*tokens, token)
        hypotheses.append((completed, b""))
        common_prefix_len = len(completed)
        for tokens, _ in hypotheses:
            while tokens[:common_prefix_len] != completed[:common_prefix_len]:
                common_prefix_len -= 1
        return (
            tuple(
                (tokens[common_prefix_len:], partial_token)
                for tokens, partial_token in hypotheses
            ),
            completed[:common_prefix_len],
        )

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether BPE builds both tokens without merging across their boundary.

        Undoes their merges in reverse order to check every pair that was adjacent at the boundary.
        Merges of equal rank apply left to right.
        """
        parts, rank_limit = self._parts, math.inf
        while self._merges.get((left, right), math.inf) >= rank_limit:
            if left in parts and (left > right or right not in parts):
                rank_limit, left = left, parts[left][1]
            elif right in parts:
                rank_limit, right = right + 1, parts[right][0]
            else:
                return True
        return False


def _as_numpy_view(table: array) -> np.ndarray:
    return np.frombuffer(table, np.intc)


class Transducer:
    """Deterministic transducer that builds transitions lazily and caches them in flat tables.

    Each state has 17 slots, indexed by a symbol's high bits. Each points to 16 more slots, indexed
    by the low nibble, which hold the transition id, or 0 if it is not built yet. The tables are
    reset once they exceed ``max_transitions`` to bound memory use.
    """

    def __init__(
        self,
        nondeterministic: NondeterministicTransducer,
        max_transitions: int = MAX_TRANSITIONS,
    ):
        self._guesser = nondeterministic
        self._max_transitions = max_transitions
        self._forget()

    def __len__(self) -> int:
        """Return the number of cached transitions."""
        return len(self._targets) - 1

    def _forget(self) -> None:
        self._slots, self._targets = array("i", [0] * 16), array("i", [0])
        self._outputs, self._output_offsets = array("i"), array("i", [0, 0])
        self._states: dict[int, State] = {}
        self._numbers: dict[State, int] = {}
        self._start = self._number(START_STATE)

    def _new_slots(self, count: int) -> int:
        self._slots.frombytes(bytes(count * self._slots.itemsize))
        return len(self._slots) - count

    def _number(self, state: State) -> int:
        if (state_id := self._numbers.get(state)) is None:
            state_id = self._numbers[state] = self._new_slots(17)
            self._states[state_id] = state
        return state_id

    def _transition(self, state_id: int, symbol: int) -> int:
        slots = self._slots
        high_slot = state_id + (symbol >> 4)
        slots[high_slot] = slots[high_slot] or self._new_slots(16)
        low_slot = slots[high_slot] + (symbol & 15)
        if not slots[low_slot]:
            target, emitted = self._guesser.step(self._states[state_id], symbol)
            slots[low_slot] = len(self._targets)
            self._targets.append(self._number(target))
            self._outputs.extend(emitted)
            self._output_offsets.append(len(self._outputs))
        return slots[low_slot]

    def _built(self, state_ids: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        slots = _as_numpy_view(self._slots)
        return slots[slots[state_ids + (symbols >> 4)] + (symbols & 15)]

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode consecutive pretokens in lockstep, returning token ids and per-pretoken counts."""
        if len(self) > self._max_transitions:
            self._forget()
        symbols = np.insert(data.astype(np.intc), offsets[1:], END_OF_PRETOKEN)
        offsets = offsets + np.arange(len(offsets))
        transition_ids = np.zeros(len(symbols), np.int64)
        positions = offsets[:-1]
        state_ids = np.full(len(offsets) - 1, self._start)
        while len(positions) >= MIN_LOCKSTEP_PRETOKENS:
            step_symbols = symbols[positions]
            step_transitions = self._built(state_ids, step_symbols)
            misses = np.flatnonzero(step_transitions == 0)
            step_transitions[misses] = list(
                map(
                    self._transition,
                    state_ids[misses].tolist(),
                    step_symbols[misses].tolist(),
                )
            )
            transition_ids[positions], active = step_transitions, np.flatnonzero(
                step_symbols != END_OF_PRETOKEN
            )
            positions = positions[active] + 1
            state_ids = _as_numpy_view(self._targets)[step_transitions[active]]
        for start, state_id in zip(positions.tolist(), state_ids.tolist()):
            remaining = symbols[
                start : offsets[np.searchsorted(offsets, start, "right")]
            ]
            for position, symbol in enumerate(remaining.tolist(), start):
                transition_ids[position] = transition_id = self._transition(
                    state_id, symbol
                )
                state_id = self._targets[transition_id]

        starts = _as_numpy_view(self._output_offsets)[transition_ids]
        counts = _as_numpy_view(self._output_offsets)[transition_ids + 1] - starts
        return _as_numpy_view(self._outputs)[
            concat_ranges(starts, counts)
        ], segment_sums(counts, offsets)
