"""A BPE vocabulary compiled into a deterministic transducer that counts tokens.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the
encoding of that pair's text. Choosing a candidate piece and validating it against the previous one
therefore defines a nondeterministic finite-state transducer, determinized here by subset
construction. A state is the text suffix on which the candidate tokenizations still disagree. Each
transition emits the number of tokens that become common to all candidates.

Most states of a real vocabulary are never reached, so transitions are compiled lazily and cached
in a table that supports vectorized lookups across many texts.
"""

from collections import defaultdict
from collections.abc import Mapping
from itertools import pairwise
from os.path import commonprefix

import numpy as np

START = 0
END_OF_TEXT = 0x110000
MAX_TRANSITIONS = 600_000

SYMBOL_BITS = 21
SLOT_BITS = 21
MIN_VECTORIZED_LANES = 16

# Validate a candidate against the previous token once it has at most this many completions.
# Pruning an invalid candidate late only delays emitting the count.
FEW_PIECES = 6

_NO_MERGE = float("-inf")


class CountingTransducer:
    """Count BPE tokens, merging the highest-scoring piece first. Unknown characters count as bytes."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self.scores = scores
        completions = defaultdict(list)
        for piece in scores:
            for length in range(1, len(piece)):
                completions[piece[:length]].append(piece)
        self.completions = dict(completions)
        bigrams = np.array(
            [(ord(a), ord(b)) for piece in scores for a, b in pairwise(piece)]
        )
        self.joinable = np.zeros(2**SLOT_BITS, bool)
        self.joinable[_pair_slots(*bigrams.reshape(-1, 2).T.astype(np.uint32))] = True
        self.forget()

    def forget(self) -> None:
        """Clear all compiled states and caches. This invalidates existing state ids."""
        self.pending, self.numbers = [""], {"": START}
        self.transitions: dict[int, int] = {}
        self.encodings: dict[str, tuple[str, ...]] = {}
        self.viable: dict[tuple[str, str], bool] = {}
        self.table = np.full((2**SLOT_BITS, 2), -1, np.int64)

    def state(self, pending: str) -> int:
        if pending not in self.numbers:
            self.numbers[pending] = len(self.pending)
            self.pending.append(pending)
        return self.numbers[pending]

    def make_room(self, state: int) -> int:
        """Clear the caches if needed to bound memory use, and return the current id of ``state``."""
        pending = self.pending[state]
        if len(self.transitions) > MAX_TRANSITIONS:
            self.forget()
        return self.state(pending)

    def resets(self, symbols: np.ndarray) -> np.ndarray:
        """Return positions that no piece spans, after which every state behaves like ``START``."""
        return (
            np.flatnonzero(~self.joinable.take(_pair_slots(symbols[:-1], symbols[1:])))
            + 1
        )

    def step(
        self, states: np.ndarray, symbols: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next states and emitted token counts for a batch of states and symbols."""
        keys = states << SYMBOL_BITS | symbols
        slots = (keys * 0x2545F4914F6CDD1D >> 64 - SLOT_BITS) & 2**SLOT_BITS - 1
        cached_keys, transitions = self.table.take(slots, axis=0).T
        if len(misses := np.flatnonzero(cached_keys != keys)):
            transitions[misses] = list(map(self._move, keys[misses].tolist()))
            self.table[slots[misses]] = np.stack(
                [keys[misses], transitions[misses]], axis=1
            )
        return transitions >> 32, transitions & 2**32 - 1

    def run(
        self,
        states: np.ndarray,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance all states in lockstep, each over its own range of ``symbols``."""
        order = np.argsort(starts - ends, kind="stable")
        states = states[order]
        starts = starts[order]
        ends = ends[order]
        counts = np.zeros(len(order), np.int64)
        neg_lengths = starts - ends
        offset = 0
        while (lanes := neg_lengths.searchsorted(-offset)) > MIN_VECTORIZED_LANES:
            states[:lanes], emitted = self.step(
                states[:lanes], symbols[offset:].take(starts[:lanes])
            )
            counts[:lanes] += emitted
            offset += 1
        for lane in range(lanes):
            state, count = int(states[lane]), 0
            for symbol in symbols[starts[lane] + offset : ends[lane]].tolist():
                state, emitted = divmod(
                    self._move(state << SYMBOL_BITS | symbol), 2**32
                )
                count += emitted
            states[lane], counts[lane] = state, counts[lane] + count
        inverse_order = np.argsort(order)
        return states[inverse_order], counts[inverse_order]

    def _move(self, key: int) -> int:
        transition = self.transitions.get(key)
        if transition is None:
            state, symbol = divmod(key, 2**SYMBOL_BITS)
            pending, finalized = self._settle(self.pending[state], symbol)
            count = sum(
                1 if token in self.scores else len(token.encode())
                for token in finalized
            )
            transition = self.transitions[key] = self.state(pending) << 32 | count
        return transition

    def _settle(self, pending: str, symbol: int) -> tuple[str, tuple[str, ...]]:
        """Consume ``symbol``; return the pending text and the tokens later input cannot change."""
        if symbol == END_OF_TEXT:
            return "", self._encoding(pending)
        text = pending + chr(symbol)
        candidates = [self._merge(text)]
        for start in range(len(text)):
            if (piece_prefix := text[start:]) in self.completions:
                prev_tokens = self._encoding(text[:start])
                if not prev_tokens or self._may_follow(prev_tokens[-1], piece_prefix):
                    candidates.append(prev_tokens)
        finalized = commonprefix(candidates)
        return text[sum(map(len, finalized)) :], finalized

    def _may_follow(self, token: str, piece_prefix: str) -> bool:
        pieces = self.completions[piece_prefix]
        if len(pieces) > FEW_PIECES:
            return True
        if (token, piece_prefix) not in self.viable:
            is_valid_pair = (
                self._merge(token + piece) == (token, piece) for piece in pieces
            )
            self.viable[token, piece_prefix] = any(is_valid_pair)
        return self.viable[token, piece_prefix]

    def _encoding(self, text: str) -> tuple[str, ...]:
        if text not in self.encodings:
            self.encodings[text] = self._merge(text)
        return self.encodings[text]

    def _merge(self, text: str) -> tuple[str, ...]:
        tokens, get_score = list(text), self.scores.get
        pair_scores = [get_score(a + b, _NO_MERGE) for a, b in pairwise(tokens)]
        while pair_scores and (best_score := max(pair_scores)) > _NO_MERGE:
            i = pair_scores.index(best_score)
            tokens[i] += tokens.pop(i + 1)
            del pair_scores[i]
            if i:
                pair_scores[i - 1] = get_score(tokens[i - 1] + tokens[i], _NO_MERGE)
            if i < len(pair_scores):
                pair_scores[i] = get_score(tokens[i] + tokens[i + 1], _NO_MERGE)
        return tuple(tokens)


def _pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first * np.uint32(40_503) + second) & np.uint32(2**SLOT_BITS - 1)
