"""A suffix automaton over words (Blumer et al., 1985), stored in flat arrays so that it is cheap to serialize."""

from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockloom.llm.units import Words

ROOT = 0
SYMBOL_BITS = 31
UNKNOWN_WORD = (1 << SYMBOL_BITS) - 1


class SuffixAutomaton(NamedTuple):
    """Accepts the word sequences in a set of passages and tracks which of them occur more than once.

    A symbol is a word's index in `vocabulary`. `link`, `depth` and `repeats` have one entry per state. A transition
    key packs the state in its high bits and the symbol in its low bits; `keys` is sorted and aligned with `targets`.
    """

    vocabulary: pa.Array
    link: np.ndarray
    depth: np.ndarray
    repeats: np.ndarray
    keys: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, passages: Words, copies: np.ndarray) -> "SuffixAutomaton":
        """Build an automaton from `passages`, where `copies` is each passage's occurrence count in the corpus."""
        encoded = passages.spelled().dictionary_encode()
        separator = len(encoded.dictionary)
        symbols = np.insert(encoded.indices.to_numpy(), passages.starts[1:], separator)
        transitions, link, depth, prefix_states = _build_automaton(symbols.tolist())
        link = np.array(link, np.int32)
        depth = np.array(depth, np.int32)

        # A state's strings have multiple end positions if another state links to it or their passage is duplicated.
        is_repeated = np.zeros(len(link), bool)
        is_repeated[prefix_states] = (copies > 1).repeat(np.diff(passages.starts) + 1)
        is_repeated[link[1:]] = True

        states = np.arange(len(transitions)).repeat(
            np.fromiter(map(len, transitions), np.int64)
        )
        keys = states << SYMBOL_BITS | np.fromiter(
            chain.from_iterable(transitions), np.int64
        )
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        order = np.argsort(keys, kind="stable")
        return cls(
            encoded.dictionary, link, depth, is_repeated, keys[order], targets[order]
        )

    def matching_statistics(self, texts: Words) -> np.ndarray:
        """For each word, return the length of the longest sequence ending there that repeats in the passages.

        All texts traverse the automaton in lockstep: each step follows a transition or, failing that, a suffix link.
        """
        symbols = (
            pc.index_in(texts.spelled(), self.vocabulary)
            .fill_null(UNKNOWN_WORD)
            .to_numpy()
        )
        states, lengths = np.zeros((2, len(symbols)), np.int64)
        position = texts.starts[:-1]
        end = texts.starts[1:]
        state, length = np.zeros((2, len(position)), np.int64)
        while (active := position < end).any():
            position = position[active]
            end = end[active]
            state = state[active]
            length = length[active]
            lookup_keys = state.astype(np.int64) << SYMBOL_BITS | symbols[position]
            transition_idx = np.minimum(
                self.keys.searchsorted(lookup_keys), len(self.keys) - 1
            )
            found = self.keys[transition_idx] == lookup_keys
            at_root = state == ROOT
            state = np.where(
                found, self.targets[transition_idx], np.maximum(self.link[state], ROOT)
            )
            length = np.where(found, length + 1, self.depth[state])
            states[position], lengths[position] = state, length
            position = position + (found | at_root)
        return np.where(self.repeats[states], lengths, self.depth[self.link[states]])


def _build_automaton(
    symbols: list[int],
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Run the online construction. Return each state's transitions, suffix link and depth, and each prefix's state."""
    transitions = [{}]
    link = [-1]
    depth = [0]
    prefix_states = []
    last = ROOT
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        link.append(ROOT)
        depth.append(depth[state] + 1)
        prefix_states.append(last)
        while (
            state >= 0
            and (target := transitions[state].setdefault(symbol, last)) == last
        ):
            state = link[state]
        if state < 0:
            continue
        if depth[target] == depth[state] + 1:
            link[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        link.append(link[target])
        depth.append(depth[state] + 1)
        link[target] = link[last] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = link[state]
    return transitions, link, depth, prefix_states
