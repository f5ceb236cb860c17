"""Byte-level suffix automata for greedy parsing of long texts."""

import numpy as np

# Number of chunks (lanes) that a text is split into for vectorised parsing.
LANES = 8192

# Number of vectorised correction steps after the speculative parse. Remaining errors are fixed sequentially.
LOCKSTEP_REPAIRS = 200


class SuffixAutomaton:
    """The minimal automaton that accepts every substring of ``reference`` (Blumer et al. 1985)."""

    def __init__(self, reference: bytes):
        self.length = len(reference)
        alphabet = np.unique(np.frombuffer(reference, np.uint8))
        # Column 0 is reserved for bytes that do not occur in the reference.
        self._width = len(alphabet) + 1
        self._columns = np.zeros(256, np.int16)
        self._columns[alphabet] = np.arange(1, self._width)
        transitions = _build_transitions(
            self._columns[np.frombuffer(reference, np.uint8)].tolist()
        )
        self._states = len(transitions)
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        self._edges = np.array(edges, np.int32).reshape(-1, 3)

    def phrase_starts(self, text: np.ndarray) -> np.ndarray:
        """Split ``text`` into longest matches (phrases) against the reference and return a mask of their starts.

        A byte missing from the reference forms its own phrase. Each lane is parsed speculatively, as if it started
        on a phrase boundary, then corrected until it synchronises with the true parse, which takes a few phrases.
        """
        table = self._table()
        lane_length = -(-len(text) // LANES)
        columns = np.zeros(lane_length * LANES, np.int16)
        columns[: len(text)] = self._columns[text]
        states = np.empty((lane_length, LANES), np.int32)
        current = np.zeros(LANES, np.int32)
        for step, symbols in enumerate(
            np.ascontiguousarray(columns.reshape(LANES, lane_length).T)
        ):
            current = table.take(current + symbols, out=states[step], mode="clip")
        states = states.T.ravel()[: len(text)]

        unverified = np.arange(1, LANES) * lane_length
        for _ in range(LOCKSTEP_REPAIRS):
            unverified = unverified[unverified < len(text)]
            corrected = table[states[unverified - 1] + columns[unverified]]
            changed = corrected != states[unverified]
            states[unverified] = corrected
            unverified = unverified[changed] + 1
        for pos in unverified.tolist():
            while pos < len(text) and (
                state := table.item(states.item(pos - 1) + columns.item(pos))
            ) != states.item(pos):
                states[pos] = state
                pos += 1
        return states < self._width * self._width

    def _table(self) -> np.ndarray:
        """Build the dense transition table, in which a mismatch starts a new phrase. States are row offsets.

        The first rows, one per symbol, are the states entered when a phrase starts with that symbol. The table is
        rebuilt for each parse so that only one language's table is in memory at a time.
        """
        width = self._width
        sources, symbols, targets = self._edges.T
        table = np.tile(
            np.arange(width, dtype=np.int32) * width, (width + self._states, 1)
        )
        table[width + sources, symbols] = (width + targets) * width
        table[symbols[sources == 0]] = table[width + targets[sources == 0]]
        return table.ravel()


def _build_transitions(symbols: list[int]) -> list[dict[int, int]]:
    """Build the automaton's transitions with the linear-time online algorithm. State 0 is the initial state."""
    transitions = [{}]
    suffix_links = [-1]
    depths = [0]

    def add_state(outgoing: dict[int, int], suffix_link: int, depth: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        depths.append(depth)
        return len(transitions) - 1

    last = 0
    for symbol in symbols:
        suffix = last
        last = add_state({}, 0, depths[last] + 1)
        while suffix >= 0 and symbol not in transitions[suffix]:
            transitions[suffix][symbol] = last
            suffix = suffix_links[suffix]
        if suffix < 0:
            continue
        target = transitions[suffix][symbol]
        if depths[target] == depths[suffix] + 1:
            suffix_links[last] = target
            continue
        suffix_links[last] = suffix_links[target] = clone = add_state(
            dict(transitions[target]), suffix_links[target], depths[suffix] + 1
        )
        while suffix >= 0 and transitions[suffix][symbol] == target:
            transitions[suffix][symbol] = clone
            suffix = suffix_links[suffix]
    return transitions
