"""A deterministic finite automaton that matches vocabulary pieces from all positions of a text at once."""

from collections.abc import Mapping

import numpy as np

DEAD, NO_PIECE = 0, -1
_NUM_CODE_POINTS = 0x110000


def to_code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class PieceAutomaton:
    """A trie with one state per piece prefix. Few characters continue a piece, so the transition table stays small."""

    def __init__(self, pieces: Mapping[str, int]):
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes, 1)}
        continuation_chars = sorted(
            {ord(prefix[-1]) for prefix in prefixes if len(prefix) > 1}
        )
        state_dtype = np.min_scalar_type(len(states))

        self.first_state, self.column = np.zeros((2, _NUM_CODE_POINTS), state_dtype)
        self.column[continuation_chars] = np.arange(1, len(continuation_chars) + 1)
        self.next_state = np.zeros(
            (len(states) + 1, len(continuation_chars) + 1), state_dtype
        )
        self.piece = np.array(
            [NO_PIECE, *(pieces.get(prefix, NO_PIECE) for prefix in prefixes)]
        )
        for prefix, state in states.items():
            if len(prefix) == 1:
                self.first_state[ord(prefix)] = state
            else:
                self.next_state[states[prefix[:-1]], self.column[ord(prefix[-1])]] = (
                    state
                )

    def matches(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the end offset and piece ID of every match in ``text``."""
        code_points = to_code_points(text)
        columns = np.append(self.column[code_points], 0)
        ends = np.arange(1, len(text) + 1)
        states = self.first_state[code_points]
        results = []
        while len(ends) or not results:
            piece_ids = self.piece[states]
            states = self.next_state[states, columns[ends]]
            matched = np.flatnonzero(piece_ids != NO_PIECE)
            active = np.flatnonzero(states != DEAD)
            results.append((ends[matched], piece_ids[matched]))
            ends, states = ends[active] + 1, states[active]
        return tuple(map(np.concatenate, zip(*results)))
