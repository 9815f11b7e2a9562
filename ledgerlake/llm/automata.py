"""Running one table-driven automaton over many texts at once.

Texts are cut into pieces of a fixed number of bytes, and all pieces of a slice take their
next step together, so that a step is a few numpy operations however many texts there are.
"""

from __future__ import annotations

import numpy as np

#: Bytes of a text that one piece covers; longer texts are cut into several.
PIECE_BYTES = 512


class Pieces:
    """The pieces of a slice of texts, longest first, so that those still running are always
    the first ones. ``lead`` bytes before a piece (where its text has them) are run through
    first, to bring the automaton into the state that the whole text would have."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lead: int = 0):
        lengths = np.diff(starts)
        counts = -(-lengths // PIECE_BYTES)
        text = np.repeat(np.arange(len(lengths)), counts)
        number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = starts[:-1][text] + number * PIECE_BYTES
        end = np.minimum(begin + PIECE_BYTES, starts[1:][text])
        warm = np.minimum(begin - starts[:-1][text], lead)
        order = np.argsort(begin - end, kind="stable")
        self.symbols, self.starts = symbols, starts
        self.text, self.begin, self.warm = text[order], begin[order], warm[order]
        size = (end - begin)[order]
        steps = int(size[0]) if len(size) else 0
        self.running = np.searchsorted(-size, -np.arange(steps), side="left")

    def count_marks(self, table: np.ndarray) -> np.ndarray:
        """Per text, how many steps of one run over the whole text are marked.
        ``table[state + symbol]`` holds twice the next state's offset, plus 1 where the step is
        marked.

        All pieces start in state 0 at first. Each is then read again from the state in which
        the piece before it ended, until it falls into step with its first reading. The few
        that end out of step are followed through the rest of their text.
        """
        steps = np.zeros(len(self.symbols), np.int32)
        state = np.zeros(len(self.text), np.int32)
        for step, n in enumerate(self.running):
            place = self.begin[:n] + step
            steps[place] = got = table[state[:n] + self.symbols[place]]
            np.right_shift(got, 1, out=state[:n])
        place = self.begin[self.begin > self.starts[self.text]]
        state, piece_end, astray = steps[place - 1] >> 1, place + PIECE_BYTES, []
        text_end = self.starts[np.searchsorted(self.starts, place, side="right")]
        while len(place):
            got = table[state + self.symbols[place]]
            apart = got >> 1 != steps[place] >> 1
            steps[place] = got
            place, state, piece_end, text_end = (x[apart] for x in (place + 1, got >> 1, piece_end, text_end))
            inside = place < np.minimum(piece_end, text_end)
            astray.extend(place[(place == piece_end) & (place < text_end)].tolist())
            place, state, piece_end, text_end = (x[inside] for x in (place, state, piece_end, text_end))
        for at in sorted(astray):
            self._follow(table, steps, at)
        marks = np.concatenate([[0], np.cumsum(steps & 1)])
        return marks[self.starts[1:]] - marks[self.starts[:-1]]

    def _follow(self, table: np.ndarray, steps: np.ndarray, at: int) -> None:
        """Correct ``steps`` from ``at`` on, up to where they are right or the text ends."""
        end = int(self.starts[np.searchsorted(self.starts, at, side="right")])
        moves, symbols, known = memoryview(table), memoryview(self.symbols), memoryview(steps)
        state = known[at - 1] >> 1
        for place in range(at, end):
            got = moves[state + symbols[place]]
            before, known[place] = known[place], got
            state = got >> 1
            if state == before >> 1:
                break

    def weigh(self, table: np.ndarray, weights: np.ndarray, root: int = 0) -> np.ndarray:
        """The weight of the step at each byte. ``table[state + symbol]`` holds the next state's
        offset, ``weights`` the step's weight."""
        state = np.full(len(self.text), root, np.int32)
        for step in range(int(self.warm.max(initial=0)), 0, -1):
            due = np.flatnonzero(self.warm >= step)
            state[due] = table[state[due] + self.symbols[self.begin[due] - step]]
        out = np.empty(len(self.symbols))
        for step, n in enumerate(self.running):
            place = self.begin[:n] + step
            at = state[:n] + self.symbols[place]
            out[place] = weights[at]
            state[:n] = table[at]
        return out
