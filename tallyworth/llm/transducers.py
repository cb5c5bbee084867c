"""Deterministic transducers that count byte-pair encoding (BPE) tokens without materializing them.

The splitter reads character classes and marks the start of each piece (pre-token). The BPE transducer reads the
bytes of a piece, and each of its transitions emits the number of tokens it finalizes.
"""

from collections.abc import Iterable, Sequence
from enum import IntEnum
from itertools import accumulate, pairwise

import numpy as np

# The pre-tokenization regex the splitter implements: contractions, words, single digits and punctuation or symbol runs.
PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

CHUNK_BYTES = 64

# Character classes. FOLLOWER is a UTF-8 continuation byte; the last four are the letters used in contractions.
CharClass = IntEnum(
    "Kind", "FOLLOWER SPACE DIGIT SIGN APOSTROPHE LETTER S_T_M_D R_V L E", start=0
)

# Splitter states: between pieces, in a word, in a punctuation run, after a leading apostrophe, and one letter past it.
_State = IntEnum("_State", "BETWEEN WORD SIGNS APOSTROPHE WANTS_E WANTS_L", start=0)

# Transition output flags: a piece starts at the current byte, or is found to have started at the previous byte.
_HERE, _BEFORE = 1, 2


def _splitter_transition(state: int, char_class: int) -> tuple[int, int]:
    """Return the next state and output flags. Each whitespace character is treated as its own piece."""
    is_letter = char_class >= CharClass.LETTER
    is_punct = char_class in (CharClass.SIGN, CharClass.APOSTROPHE)
    contractions = {
        CharClass.S_T_M_D: _State.BETWEEN,
        CharClass.R_V: _State.WANTS_E,
        CharClass.L: _State.WANTS_L,
    }
    if char_class == CharClass.FOLLOWER or state == _State.WORD and is_letter:
        return state, 0
    if (state, char_class) in (
        (_State.WANTS_E, CharClass.E),
        (_State.WANTS_L, CharClass.L),
    ):
        return _State.BETWEEN, 0
    if state in (_State.WANTS_E, _State.WANTS_L):
        next_state, flags = _splitter_transition(_State.WORD, char_class)
        return next_state, flags | _BEFORE
    if state == _State.APOSTROPHE and char_class in contractions:
        return contractions[char_class], 0
    if state in (_State.SIGNS, _State.APOSTROPHE) and is_punct:
        return _State.SIGNS, 0
    start_states = {
        CharClass.SIGN: _State.SIGNS,
        CharClass.APOSTROPHE: _State.APOSTROPHE,
    }
    return (
        _State.WORD if is_letter else start_states.get(char_class, _State.BETWEEN)
    ), _HERE


# Both tables are indexed by character class * number of states + state.
_NEXT, _MARKS = np.array(
    [
        _splitter_transition(state, char_class)
        for char_class in CharClass
        for state in _State
    ],
    np.uint8,
).T.copy()
_STATES = len(_State)


def compose_prefixes(state_maps: np.ndarray) -> np.ndarray:
    """Compose state maps (one per row) with an inclusive prefix scan of logarithmic depth."""
    state_maps, stride = state_maps.copy(), 1
    while stride < len(state_maps):
        state_maps[stride:] = np.take_along_axis(
            state_maps[stride:], state_maps[:-stride], axis=1
        )
        stride *= 2
    return state_maps


def find_piece_starts(char_classes: np.ndarray) -> np.ndarray:
    """Return the start offset of each piece, given per-byte character classes. The last byte must be a space.

    The splitter is vectorized across chunks. The first pass runs each chunk from every state to build its state map.
    A prefix scan over the maps gives each chunk's actual entry state, and a second pass from there collects the flags.
    """
    rows = (
        np.pad(char_classes * np.uint8(_STATES), (0, -len(char_classes) % CHUNK_BYTES))
        .reshape(-1, CHUNK_BYTES)
        .T.copy()
    )
    state_maps = np.arange(_STATES, dtype=np.uint8)[:, None]
    for row in rows:
        state_maps = _NEXT.take(row + state_maps)
    states = np.append(np.uint8(0), compose_prefixes(state_maps.T)[:-1, 0])
    for row in rows:
        row += states
        states = _NEXT.take(row)
    flags = _MARKS.take(rows).T.ravel()
    return np.flatnonzero((flags & _HERE) | (np.roll(flags, -1) & _BEFORE))


def end_of_piece_symbol(symbol: str) -> str:
    """Return the symbol for the last byte of a piece. Other bytes map to the code point of the same value."""
    return chr(256 + ord(symbol))


class BPETransducer:
    """A transducer over the bytes of a piece, with transitions compiled lazily from ranked merges.

    A state is the pending suffix of the input whose tokenization later bytes could still change. For any continuation,
    some token starts at a position where the remainder of the state is a token prefix, and the tokens before it are
    those of the state up to that position. A boundary shared by all such candidate positions is therefore final. A
    transition counts the tokens before that boundary and moves to the state for the suffix after it.
    """

    # The transition cache is cleared once it exceeds this size, to bound task memory.
    MAX_TRANSITIONS = 1_000_000

    # Transitions are packed as: state ID * _SYMBOLS + symbol -> next state ID * _SYMBOLS + token count.
    _SYMBOLS = 1 << 16

    def __init__(self, merges: Sequence[tuple[str, str]]) -> None:
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = [left + right for left, right in merges]
        self._openings = {
            token[:size] for token in tokens for size in range(1, len(token))
        }
        self._forget()

    def count(self, pieces: Iterable[bytes]) -> list[int]:
        """Return the token count of each piece. Pieces must be non-empty."""
        if len(self._transitions) > self.MAX_TRANSITIONS:
            self._forget()
        get_cached = self._transitions.get
        count_mask = self._SYMBOLS - 1
        counts = []
        for piece in pieces:
            state = total = 0
            for symbol in (*piece[:-1], 256 + piece[-1]):
                transition = get_cached(state + symbol) or self._compile(state, symbol)
                n_tokens = transition & count_mask
                state = transition - n_tokens
                total = total + n_tokens
            counts.append(total)
        return counts

    def _forget(self) -> None:
        self._transitions, self._states, self._numbers = {}, [""], {"": 0}

    def _borders(self, symbols: str) -> list[int]:
        """Return token end offsets after repeatedly merging the best-ranked pair, leftmost first."""
        parts, unranked = list(symbols), len(self._ranks)
        ranks = [self._ranks.get(pair, unranked) for pair in pairwise(parts)]
        while ranks and (best_rank := min(ranks)) < unranked:
            i = ranks.index(best_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i > 0:
                ranks[i - 1] = self._ranks.get((parts[i - 1], parts[i]), unranked)
            if i < len(ranks):
                ranks[i] = self._ranks.get((parts[i], parts[i + 1]), unranked)
        return list(accumulate(map(len, parts)))

    def _compile(self, state: int, symbol: int) -> int:
        pending = self._states[state // self._SYMBOLS] + chr(symbol)
        candidate_starts = [
            i for i in range(len(pending)) if pending[i:] in self._openings
        ] + [len(pending)]
        finalized = self._borders(pending[: candidate_starts[0]])
        for start in candidate_starts[1:]:
            if finalized:
                boundaries = self._borders(pending[:start])
                finalized = [
                    boundary for boundary in finalized if boundary in boundaries
                ]

        suffix = pending[finalized[-1] :] if finalized else pending
        if suffix not in self._numbers:
            self._numbers[suffix] = len(self._states)
            self._states.append(suffix)
        transition = self._transitions[state + symbol] = self._numbers[
            suffix
        ] * self._SYMBOLS + len(finalized)
        return transition
