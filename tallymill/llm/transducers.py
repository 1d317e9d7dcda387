"""A byte-level BPE tokenizer as two deterministic transducers, with data-parallel execution.

`PreTokenizer` flags the start of each piece (pre-token). `MergeCounter` reads the flagged bytes,
and each of its transitions emits the number of tokens it finalizes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate, pairwise

import numpy as np

CHUNK_SIZE = 128
WARMUP_LENGTH = 16
MAX_SPECULATION_LENGTH = 256

TransitionFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def transduce(
    transition_fn: TransitionFn, symbols: np.ndarray, state: int = 0
) -> tuple[np.ndarray, int]:
    """Run a transducer and return its output for each symbol and its final state.

    The number of symbols must be a multiple of `CHUNK_SIZE`. Chunks are executed speculatively in
    lockstep, with one *run* per candidate entry state: first a state predicted from the preceding
    symbols, then any other exit state of the previous chunk. Composing the resulting state maps by
    pointer doubling (a parallel prefix scan) selects the correct run for each chunk.
    """
    chunks = symbols.reshape(-1, CHUNK_SIZE)
    predicted_states, _ = _advance_states(
        transition_fn, np.zeros(len(chunks) - 1, np.int64), chunks[:-1, -WARMUP_LENGTH:]
    )
    pending = np.arange(len(chunks)) << 32 | np.append(state, predicted_states)
    runs = pending[:0]
    exits = []
    outputs = []
    speculation_length = 1
    while len(pending):
        end_states, emitted = _advance_states(
            transition_fn, pending & 0xFFFFFFFF, chunks[pending >> 32]
        )
        runs = np.append(runs, pending)
        exits.append((pending >> 32) + 1 << 32 | end_states)
        outputs.append(emitted)
        # In repetitive input, a state missing from one chunk tends to be missing from later ones.
        candidates = np.setdiff1d(exits[-1], runs)[:, None] + (
            np.arange(speculation_length) << 32
        )
        pending = np.setdiff1d(candidates[candidates >> 32 < len(chunks)], runs)
        speculation_length = min(2 * speculation_length, MAX_SPECULATION_LENGTH)

    next_runs = np.concatenate(exits)
    order = np.argsort(runs)
    successors = order.take(np.searchsorted(runs, next_runs, sorter=order), mode="clip")
    path = np.zeros(1, np.int64)
    while len(path) < len(chunks):
        path = np.append(path, successors[path])[: len(chunks)]
        successors = successors[successors]
    return np.concatenate(outputs)[path].ravel(), int(next_runs[path[-1]] & 0xFFFFFFFF)


def _advance_states(
    transition_fn: TransitionFn, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    outputs = np.empty(chunks.shape[::-1], np.uint16)
    for position, symbols in enumerate(np.ascontiguousarray(chunks.T)):
        states, outputs[position] = transition_fn(states, symbols)
    return states, outputs.T


# Character classes. The last five encode lookahead: the last space or other whitespace character
# before a word, an apostrophe before a one- or two-letter contraction suffix, and end of text.
CHAR_CLASSES = (
    LETTER,
    DIGIT,
    OTHER,
    SPACE,
    LAST_BLANK,
    LAST_SPACE,
    SHORT_MARK,
    LONG_MARK,
    END,
) = range(9)


class PreTokenizer:
    """Transducer that reads character classes and emits 1 for each character that starts a piece.

    A piece is a contraction, a run of letters, digits or other symbols with an optional leading
    space, or any remaining whitespace.
    """

    STATES = (
        BETWEEN,
        LETTERS,
        DIGITS,
        OTHERS,
        SPACES,
        AFTER_BLANK,
        ONE_MORE,
        TWO_MORE,
    ) = range(8)

    def __init__(self) -> None:
        transitions = [
            self._move(state, char_class)
            for state in self.STATES
            for char_class in CHAR_CLASSES
        ]
        self._targets, self._cuts = np.array(transitions, np.uint8).T.copy()

    def _move(self, state: int, char_class: int) -> tuple[int, bool]:
        if char_class == END:
            return self.BETWEEN, True
        if state in (self.TWO_MORE, self.ONE_MORE):
            return self.ONE_MORE if state == self.TWO_MORE else self.BETWEEN, False
        if char_class in (LAST_BLANK, LAST_SPACE):
            return self.AFTER_BLANK if char_class == LAST_BLANK else self.BETWEEN, True
        if char_class == SPACE:
            return self.SPACES, state != self.SPACES
        if char_class in (SHORT_MARK, LONG_MARK) and state not in (
            self.OTHERS,
            self.AFTER_BLANK,
        ):
            return self.ONE_MORE if char_class == SHORT_MARK else self.TWO_MORE, True
        next_state = {LETTER: self.LETTERS, DIGIT: self.DIGITS}.get(
            char_class, self.OTHERS
        )
        return next_state, state not in (next_state, self.AFTER_BLANK)

    def step(
        self, states: np.ndarray, char_classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = states * len(CHAR_CLASSES) + char_classes
        return self._targets.take(indices), self._cuts.take(indices)


# A `MergeCounter` symbol is a byte, plus the `STARTS_PIECE` flag if it starts a piece.
# `END_BYTE` never occurs in valid UTF-8.
END_BYTE = 0xFF
STARTS_PIECE = 0x100
SYMBOLS = 0x200


class MergeCounter:
    """Transducer that reads flagged bytes and emits the number of BPE tokens each one finalizes.

    A state is the suffix of the current piece whose tokenization later bytes could still change.
    There are too many states to enumerate, so transitions are compiled lazily from the merges and
    cached in a fixed-size table.
    """

    TABLE_BITS = 22
    MAX_REMEMBERED = 600_000

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]) -> None:
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = [left + right for left, right in merges]
        self._unfinished = {
            token[:size] for token in tokens for size in range(1, len(token))
        }
        self._table: np.ndarray | None = None
        self._pending = [b""]
        self._states = {b"": 0}
        self._borders = {}

    def make_room(self, state: int) -> int:
        """Initialize the caches, or reset them if too large, and return the new id of `state`."""
        pending = self._pending[state]
        if self._table is None or len(self._borders) > self.MAX_REMEMBERED:
            self._table = np.full((1 << self.TABLE_BITS, 3), -1, np.int32)
            self._pending, self._states, self._borders = [b""], {b"": 0}, {}
        return self._number(pending)

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = states.astype(np.int32) * SYMBOLS + symbols
        slots = keys.view(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(
            32 - self.TABLE_BITS
        )
        entries = self._table.take(slots, axis=0)
        if len(cache_misses := np.flatnonzero(entries[:, 0] != keys)):
            missing_keys = keys[cache_misses].tolist()
            compiled = {
                key: (key, *self._compile(*divmod(key, SYMBOLS)))
                for key in set(missing_keys)
            }
            for row, key in zip(cache_misses.tolist(), missing_keys):
                entries[row] = self._table[slots[row]] = compiled[key]
        return entries[:, 1], entries[:, 2]

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """Return a transition's target state and the number of tokens it emits.

        For any continuation, some token starts at a position where the remaining pending bytes are
        a token prefix, and the bytes before it are tokenized as they would be in isolation. The
        boundaries common to all of those tokenizations are therefore final.
        """
        pending, token_count = self._pending[state], 0
        if symbol & STARTS_PIECE:
            pending, token_count = b"", self._borders_of(pending).bit_count() - 1
        if (byte := symbol % STARTS_PIECE) != END_BYTE:
            pending += bytes([byte])
        final_boundaries = self._borders_of(pending)
        for start in range(len(pending)):
            if pending[start:] in self._unfinished:
                final_boundaries &= self._borders_of(pending[:start])
        return (
            self._number(pending[final_boundaries.bit_length() - 1 :]),
            token_count + final_boundaries.bit_count() - 1,
        )

    def _number(self, pending: bytes) -> int:
        if pending not in self._states:
            self._states[pending] = len(self._pending)
            self._pending.append(pending)
        return self._states[pending]

    def _borders_of(self, piece: bytes) -> int:
        """Return a bitmask of the token boundaries in `piece` after applying the merges."""
        if piece not in self._borders:
            parts = [piece[i : i + 1] for i in range(len(piece))]
            no_merge_rank = len(self._ranks)
            while ranks := [
                self._ranks.get(pair, no_merge_rank) for pair in pairwise(parts)
            ]:
                if (best_rank := min(ranks)) == no_merge_rank:
                    break
                merge_index = ranks.index(best_rank)
                parts[merge_index] += parts.pop(merge_index + 1)
            self._borders[piece] = sum(
                1 << end for end in accumulate(map(len, parts), initial=0)
            )
        return self._borders[piece]
