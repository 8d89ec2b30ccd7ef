"""A generalised suffix automaton that recognises every substring of a set of token sequences."""

import itertools
from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

_NONE = -1


class SuffixAutomaton:
    """Matches windows of the indexed sequences in a token stream. Stored in flat arrays, about 70 bytes per token.

    A window of sequence `i` is any of its n-grams of length `widths[i]`. Identical windows share an ID.
    """

    def __init__(self, sequences: Sequence[Sequence[int]], widths: Sequence[int]):
        builder = _AutomatonBuilder()
        for sequence in sequences:
            builder.add(sequence)
        self._links = array("i", builder.links)
        self._lengths = array("i", builder.lengths)
        self._first_move = _offsets(map(len, builder.moves))
        self._tokens = array(
            "i",
            (token for transitions in builder.moves for token in sorted(transitions)),
        )
        self._targets = array(
            "i",
            (
                transitions[token]
                for transitions in builder.moves
                for token in sorted(transitions)
            ),
        )

        sequences_by_window = defaultdict(list)
        for sequence_id, (sequence, width) in enumerate(zip(sequences, widths)):
            for state in set(builder.window_states(sequence, width)):
                sequences_by_window[state, width].append(sequence_id)
        self.widths = array("i", (width for _, width in sequences_by_window))
        self._first_owner = _offsets(map(len, sequences_by_window.values()))
        self._owners = array(
            "i", itertools.chain.from_iterable(sequences_by_window.values())
        )
        self._chain_windows([state for state, _ in sequences_by_window])

    def _chain_windows(self, states: list[int]) -> None:
        """Build a linked list per state of its own windows, followed by those of its suffixes."""
        windows_by_state = defaultdict(list)
        for window_id, state in enumerate(states):
            windows_by_state[state].append(window_id)
        self._first_window, self._next_window = array("i", [_NONE]) * len(
            self._links
        ), array("i", states)
        for state in sorted(range(1, len(self._links)), key=self._lengths.__getitem__):
            head = self._first_window[self._links[state]]
            for window_id in windows_by_state.get(state, ()):
                self._next_window[window_id], head = head, window_id
            self._first_window[state] = head

    def owners(self, window_id: int) -> Sequence[int]:
        """Return the indices of the sequences that contain the window."""
        return self._owners[
            self._first_owner[window_id] : self._first_owner[window_id + 1]
        ]

    def scan(self, stream: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield (last token position, window ID, length of the longest match ending there) for each window match."""
        state = match_length = 0
        for pos, token in enumerate(stream):
            while (target := self._move(state, token)) == _NONE and state:
                state = self._links[state]
                match_length = self._lengths[state]
            if target != _NONE:
                state, match_length = target, match_length + 1
            window_id = self._first_window[state]
            while window_id != _NONE:
                if self.widths[window_id] <= match_length:
                    yield pos, window_id, match_length
                window_id = self._next_window[window_id]

    def _move(self, state: int, token: int) -> int:
        end = self._first_move[state + 1]
        index = bisect_left(self._tokens, token, self._first_move[state], end)
        return (
            self._targets[index]
            if index < end and self._tokens[index] == token
            else _NONE
        )


class _AutomatonBuilder:
    """Builds the automaton incrementally, tracking each state's transitions, suffix link and maximum length."""

    def __init__(self):
        self.moves = [{}]
        self.links = [_NONE]
        self.lengths = [0]

    def add(self, sequence: Sequence[int]) -> None:
        last = 0
        for token in sequence:
            last = (
                self._exact_target(last, token)
                if token in self.moves[last]
                else self._append(last, token)
            )

    def window_states(self, sequence: Sequence[int], width: int) -> Iterator[int]:
        state = 0
        for prefix_length, token in enumerate(sequence, 1):
            state = self.moves[state][token]
            while self.lengths[self.links[state]] >= width:
                state = self.links[state]
            if prefix_length >= width:
                yield state

    def _append(self, state: int, token: int) -> int:
        new_state = self._new_state({}, 0, self.lengths[state] + 1)
        while state != _NONE and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state != _NONE:
            self.links[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Return the transition's target state, cloning it first if it also represents longer substrings."""
        target = self.moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._new_state(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while state != _NONE and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _new_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1


def _offsets(counts: Iterable[int]) -> array:
    return array("i", itertools.accumulate(counts, initial=0))
