"""A generalised suffix automaton that compactly indexes all substrings of a set of sequences."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """A suffix automaton built online (Blumer et al., 1985), with fewer than two states per token.

    Each state represents the substrings with the same end positions. The longest has
    ``length[state]`` tokens; the rest are its suffixes longer than ``length[link[state]]``.
    """

    def __init__(self, sequences: Iterable[Iterable[Hashable]]):
        self.moves: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def matches(self, tokens: Iterable[Hashable]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        transitions = self.moves
        link = self.link
        length = self.length
        state, match_length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = link[state]
                match_length = length[state]
            state = transitions[state].get(token, ROOT)
            match_length += state != ROOT
            yield state, match_length

    def windows(self, sequence: Iterable[Hashable], size: int) -> Iterator[int]:
        """Yield the state for each ``size``-token window of an already indexed sequence."""
        state = ROOT
        for n_tokens, token in enumerate(sequence, start=1):
            state = self.moves[state][token]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if n_tokens >= size:
                yield state

    def by_length(self) -> list[int]:
        """Return the non-root states sorted by length, so each follows its suffix link target."""
        return sorted(range(1, len(self.length)), key=self.length.__getitem__)

    def _extend(self, last: int, token: Hashable) -> int:
        if token in self.moves[last]:
            return self._exact_target(last, token)
        new_state = self._add(self.length[last] + 1, ROOT, {})
        state = last
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: Hashable) -> int:
        """Return the transition target of length ``length[state] + 1``, cloning it if needed."""
        target = self.moves[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(
            self.length[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add(self, length: int, link: int, transitions: dict) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1
