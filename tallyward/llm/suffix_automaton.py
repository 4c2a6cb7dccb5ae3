"""Suffix automaton of a reference text (Blumer et al., 1985), and greedy longest-match parsing against it."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

# With fewer texts remaining than this, a scalar loop per text is faster than a vectorized step over all of them.
_MIN_VECTORIZED_BATCH_SIZE = 64


@dataclass(frozen=True)
class SuffixAutomaton:
    """Stores transitions in `edges` as (state, byte, next state) rows, fewer than three per byte of reference `size`."""

    size: int
    edges: np.ndarray

    @classmethod
    def of(cls, reference: bytes) -> Self:
        transitions = [{}]
        suffix_link = [-1]
        max_length = [0]
        last = 0
        for byte in reference:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            max_length.append(max_length[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_link[state]
            if state < 0:
                continue
            suffix_link[last] = next_state = transitions[state][byte]
            if max_length[next_state] > max_length[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[next_state]))
                suffix_link.append(suffix_link[next_state])
                max_length.append(max_length[state] + 1)
                suffix_link[next_state] = suffix_link[last] = clone
                while state >= 0 and transitions[state][byte] == next_state:
                    transitions[state][byte] = clone
                    state = suffix_link[state]
        edges = [
            (state, byte, target)
            for state, outgoing in enumerate(transitions)
            for byte, target in outgoing.items()
        ]
        return cls(len(reference), np.array(edges, np.int32).reshape(-1, 3))

    def count_phrases(self, texts: Sequence[bytes]) -> np.ndarray:
        """Count the phrases in each text, where a phrase is the longest match in the reference or one unknown byte."""
        table, byte_to_symbol, phrase_start_offset = self._parser()
        lengths = np.array([len(text) for text in texts], np.int64)
        longest_first = np.argsort(-lengths, kind="stable")
        symbols = b"".join(texts).translate(byte_to_symbol)
        symbol_array = np.frombuffer(symbols, np.uint8)
        starts = (np.cumsum(lengths) - lengths)[longest_first]
        lengths = lengths[longest_first]
        states = np.full(len(texts), phrase_start_offset, table.dtype)
        counts = np.zeros(len(texts), np.int64)

        vectorized_steps = (
            int(lengths[_MIN_VECTORIZED_BATCH_SIZE - 1])
            if len(texts) >= _MIN_VECTORIZED_BATCH_SIZE
            else 0
        )
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(vectorized_steps)).tolist()
        ):
            states[:num_active] = next_states = table.take(
                states[:num_active] + symbol_array[step:].take(starts[:num_active])
            )
            counts[:num_active] += next_states >= phrase_start_offset

        transitions = memoryview(table)
        for i in np.flatnonzero(lengths > vectorized_steps):
            state, count = int(states[i]), 0
            for symbol in symbols[
                starts[i] + vectorized_steps : starts[i] + lengths[i]
            ]:
                state = transitions[state + symbol]
                if state >= phrase_start_offset:
                    count += 1
            counts[i] += count
        return counts[np.argsort(longest_first)]

    def _parser(self) -> tuple[np.ndarray, bytes, int]:
        """Return the greedy parser's flat transition table, byte-to-symbol mapping and first phrase-start state.

        States are represented by their row offsets. Where the automaton has no transition, the table points to that
        symbol's phrase-start state: a copy of the state reached from the root on that symbol. Symbol 0 represents all
        bytes absent from the reference, and its phrase-start state has no transitions of its own.
        """
        state, byte, target = self.edges.T
        alphabet = np.unique(byte)
        byte_to_symbol = np.zeros(256, np.uint8)
        byte_to_symbol[alphabet] = np.arange(1, len(alphabet) + 1)
        num_symbols = len(alphabet) + 1
        num_states = int(target.max(initial=0)) + 1
        table = np.tile(
            np.arange(num_states, num_states + num_symbols, dtype=np.int32),
            (num_states + num_symbols, 1),
        )
        table[state, byte_to_symbol[byte]] = target
        table[num_states + 1 :] = table[table[0, 1:]]
        table *= num_symbols
        return table.ravel(), byte_to_symbol.tobytes(), num_states * num_symbols
