"""A word-level suffix automaton that accepts every contiguous word sequence in its passages."""

import pickle
import zlib
from collections.abc import Iterable
from typing import NamedTuple

# Words are never empty, so a match cannot cross a passage boundary.
_PASSAGE_SEPARATOR = b""


class SuffixAutomaton(NamedTuple):
    """Stores each state's transitions by word, suffix link and longest sequence length."""

    moves: list[dict[bytes, int]]
    links: list[int]
    lengths: list[int]

    @classmethod
    def build(cls, passages: Iterable[bytes]) -> "SuffixAutomaton":
        """Build the automaton one word at a time, in linear time (Blumer et al., 1985)."""
        transitions = [{}]
        links = [-1]
        lengths = [0]
        last = 0
        for passage in passages:
            for word in (*passage.split(), _PASSAGE_SEPARATOR):
                state, last = last, len(transitions)
                transitions.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                while (
                    state >= 0
                    and (next_state := transitions[state].setdefault(word, last))
                    == last
                ):
                    state = links[state]
                if state < 0:
                    continue
                if lengths[next_state] == lengths[state] + 1:
                    links[last] = next_state
                    continue
                clone = len(transitions)
                transitions.append(transitions[next_state].copy())
                links.append(links[next_state])
                lengths.append(lengths[state] + 1)
                links[next_state] = links[last] = clone
                while state >= 0 and transitions[state][word] == next_state:
                    transitions[state][word] = clone
                    state = links[state]
        return cls(transitions, links, lengths)

    def matching_statistics(self, words: Iterable[bytes]) -> list[int]:
        """Return the length of the longest match ending at each word."""
        transitions, links, lengths = self
        state, length, match_lengths = 0, 0, []
        for word in words:
            while (next_state := transitions[state].get(word)) is None and state:
                state = links[state]
                length = lengths[state]
            if next_state is not None:
                state, length = next_state, length + 1
            match_lengths.append(length)
        return match_lengths

    def to_bytes(self) -> bytes:
        """Serialize the automaton for transfer between tasks of the same job."""
        return zlib.compress(pickle.dumps(tuple(self), pickle.HIGHEST_PROTOCOL), 1)

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "SuffixAutomaton":
        """Deserialize an automaton from the output of ``to_bytes``."""
        return cls(*pickle.loads(zlib.decompress(serialized)))
