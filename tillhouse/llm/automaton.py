"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1985)."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

Words = Sequence[bytes]


class SuffixAutomaton:
    """Matches any contiguous word sequence within an item, using at most two states per item word.

    A window is an n-gram of `window` words from an item, or the whole item if it is shorter.
    """

    def __init__(self, items: Sequence[tuple[str, Words]], window: int):
        self._moves: list[dict[bytes, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self._windows = self._windows_by_state(items, window)

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, frozenset[str]]]:
        """Yield `(start, end, item_ids)` for each occurrence of a window in `words`.

        A single pass tracks the longest match against any item that ends at each word.
        """
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        windows = self._windows
        state = match_length = 0
        for end, word in enumerate(words, start=1):
            while state and word not in transitions[state]:
                state = suffix_links[state]
                match_length = lengths[state]
            if state := transitions[state].get(word, 0):
                match_length += 1
                for size, item_ids in windows[state]:
                    if size <= match_length:
                        yield end - size, end, item_ids

    def _extend(self, state: int, word: bytes) -> int:
        if word in self._moves[state]:
            return self._step_exactly(state, word)
        new_state = self._add_state({}, 0, self._lengths[state] + 1)
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._step_exactly(state, word)
        return new_state

    def _step_exactly(self, state: int, word: bytes) -> int:
        """Follow a transition, first cloning the target if it also represents longer sequences."""
        target = self._moves[state][word]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._links[target], length)
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1

    def _windows_by_state(
        self, items: Sequence[tuple[str, Words]], window: int
    ) -> list[tuple]:
        """Return, for each state, the size and item ids of every window that can end there."""
        direct_windows = defaultdict(lambda: defaultdict(set))
        for item_id, words in items:
            state, size = 0, min(window, len(words))
            for end, word in enumerate(words, start=1):
                state = self._moves[state][word]
                while self._lengths[self._links[state]] >= size:
                    state = self._links[state]
                if end >= size:
                    direct_windows[state][size].add(item_id)
        windows: list[tuple] = [()] * len(self._moves)
        interned: dict[tuple, tuple] = {}
        for state in sorted(range(1, len(windows)), key=self._lengths.__getitem__):
            state_windows = tuple(
                (size, frozenset(ids))
                for size, ids in direct_windows.pop(state, {}).items()
            )
            all_windows = state_windows + windows[self._links[state]]
            windows[state] = interned.setdefault(all_windows, all_windows)
        return windows
