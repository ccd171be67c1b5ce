"""A tokenizer compiled into a deterministic finite-state transducer over characters.

Each transition stores the tokens it emits and their count. The full transition table would be huge
and mostly unused, so transitions are compiled lazily on first use, as in a regex engine's lazy
DFA. Each later use costs only a few array lookups.
"""

from array import array
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from loanlake.llm.word_bpe import START, WordBpe

# A transition table larger than this is cleared before the next texts are processed.
MAX_TRANSITIONS = 800_000

_CHARACTER_BITS = 21
_CACHE_BITS = 22
_CHARACTERS_AT_ONCE = 1 << 21
_WORDS_PER_LANE = 32
_FEWEST_LANES = 16
_END_OF_TEXT = "\udfff"
_END_OF_TEXT_ID = 0xFFFFFFFF


def _as_numpy_view(values: array) -> np.ndarray:
    return np.frombuffer(values, values.typecode)


class Transducer:
    """Counts tokens and encodes text using the compiled rules of a :class:`WordBpe` tokenizer."""

    def __init__(self, rules: WordBpe) -> None:
        self.rules = rules
        self._clear()

    def _clear(self) -> None:
        # A transition's key is its state code plus its code point. Arrays are in transition order.
        self._states: list[str] = []
        self._codes: dict[str, int] = {}
        self._by_key: dict[int, int] = {}
        self._keys, self._targets = array("q"), array("q")
        self._counts, self._first_ids, self._ids = array("H"), array("q"), array("I")
        self._cache = np.zeros(1 << _CACHE_BITS, np.int32)
        self._transition(self._code(START) + ord(" "))

    def _code(self, state: str) -> int:
        if state not in self._codes:
            self._codes[state] = len(self._states) << _CHARACTER_BITS
            self._states.append(state)
        return self._codes[state]

    def _transition(self, key: int) -> int:
        if key not in self._by_key:
            state_index, code_point = divmod(key, 1 << _CHARACTER_BITS)
            is_end_of_text = chr(code_point) == _END_OF_TEXT
            character = " " if is_end_of_text else chr(code_point)
            next_state, token_ids = self.rules.step(
                self._states[state_index], character
            )
            token_ids += [_END_OF_TEXT_ID] * is_end_of_text
            self._by_key[key] = len(self._keys)
            self._keys.append(key)
            self._targets.append(self._code(next_state))
            self._counts.append(len(token_ids))
            self._first_ids.append(len(self._ids))
            self._ids.extend(token_ids)
        return self._by_key[key]

    def _transitions(self, keys: np.ndarray) -> np.ndarray:
        """Look up the transitions for a batch of keys through a direct-mapped cache."""
        slots = (keys * 0x2545F4914F6CDD1D >> 64 - _CACHE_BITS) & (1 << _CACHE_BITS) - 1
        transitions = self._cache.take(slots).astype(np.intp)
        misses = np.flatnonzero(_as_numpy_view(self._keys).take(transitions) != keys)
        self._cache[slots[misses]] = transitions[misses] = [
            *map(self._transition, keys[misses].tolist())
        ]
        return transitions

    def _read(
        self, text: str, start_offsets: np.ndarray, states: Sequence[str]
    ) -> np.ndarray:
        """Return the transition taken at each character, given the states at ``start_offsets``.

        A space resets every state to the start state. Lanes that begin after a space are therefore
        independent, and one vectorized step advances them all by a character.
        """
        if len(self._keys) > MAX_TRANSITIONS:
            self._clear()
        code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<i4")
        space_offsets = np.flatnonzero(code_points[:-1] == ord(" "))
        positions = np.union1d(start_offsets, space_offsets[::_WORDS_PER_LANE] + 1)
        state_codes = np.full(len(positions), self._code(START))
        state_codes[np.searchsorted(positions, start_offsets)] = [
            self._code(state) for state in states
        ]
        ends = np.append(positions[1:], len(code_points))
        transitions = np.empty(len(code_points), np.intp)
        while len(positions) >= _FEWEST_LANES:
            transitions[positions] = lane_transitions = self._transitions(
                state_codes + code_points.take(positions)
            )
            state_codes = _as_numpy_view(self._targets).take(lane_transitions)
            positions = positions + 1
            if not (active := positions < ends).all():
                state_codes = state_codes[active]
                positions = positions[active]
                ends = ends[active]
        for state_code, start, end in zip(
            state_codes.tolist(), positions.tolist(), ends.tolist()
        ):
            for i in range(start, end):
                transitions[i] = transition = self._transition(
                    state_code + ord(text[i])
                )
                state_code = self._targets[transition]
        return transitions

    def _target(self, transition: int) -> str:
        return self._states[self._targets[transition] >> _CHARACTER_BITS]

    def run(
        self, states: Sequence[str], texts: Sequence[str]
    ) -> tuple[list[str], np.ndarray]:
        """Run each prepared, non-empty text from its state. Return new states and token counts."""
        if not texts:
            return [], np.zeros(0, np.int64)
        offsets = np.cumsum([0, *map(len, texts)])
        transitions = self._read("".join(texts), offsets[:-1], states)
        counts = np.add.reduceat(
            _as_numpy_view(self._counts).take(transitions), offsets[:-1], dtype=np.int64
        )
        return [
            self._target(last) for last in transitions[offsets[1:] - 1].tolist()
        ], counts

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each complete text."""
        joined = "".join(self.rules.prepare(text) + _END_OF_TEXT for text in texts)
        id_chunks, state = [np.zeros(0, np.uint32)], START
        for start in range(0, len(joined), _CHARACTERS_AT_ONCE):
            transitions = self._read(
                joined[start : start + _CHARACTERS_AT_ONCE], np.array([0]), [state]
            )
            state = self._target(transitions[-1])
            emitting = transitions.take(
                np.flatnonzero(_as_numpy_view(self._counts).take(transitions) > 0)
            )
            counts = _as_numpy_view(self._counts).take(emitting).astype(np.intp)
            shifts = (
                _as_numpy_view(self._first_ids).take(emitting)
                - counts.cumsum()
                + counts
            ).repeat(counts)
            id_chunks.append(
                _as_numpy_view(self._ids).take(shifts + np.arange(len(shifts)))
            )
        token_ids = np.concatenate(id_chunks)
        ends = np.flatnonzero(token_ids == _END_OF_TEXT_ID).tolist()
        return [
            token_ids[prev_end + 1 : end] for prev_end, end in zip([-1, *ends], ends)
        ]


@lru_cache(maxsize=1)
def compiled(definition: str) -> Transducer:
    """Return the transducer for a tokenizer definition, cached per process across tasks."""
    return Transducer(WordBpe(definition))
