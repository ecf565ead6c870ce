"""A word-level generalised suffix automaton over multiple items (Blumer et al., 1985).

The automaton accepts every contiguous word sequence of any item. Scanning a text yields, at each
word, the length of the longest sequence that ends there and occurs in an item.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from modulelake.llm.words import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    sorted_unique,
)
from modulelake.sources.records import register_pickle_by_value

LANE_WORDS = 64


def _build_automaton(
    items: list[list[int]],
) -> tuple[list[dict], list[int], list[int], list[int]]:
    """Return each state's transitions, suffix link and maximum length, and each item's final state."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    final_states = []

    def add_state(state_transitions: dict, suffix_link: int, length: int) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        max_lengths.append(length)
        return len(transitions) - 1

    def get_or_clone_successor(state: int, word: int) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning if needed."""
        target = transitions[state][word]
        if max_lengths[target] == max_lengths[state] + 1:
            return target
        clone = add_state(
            dict(transitions[target]), suffix_links[target], max_lengths[state] + 1
        )
        suffix_links[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = suffix_links[state]
        return clone

    for item in items:
        last = 0
        for word in item:
            if word in transitions[last]:
                last = get_or_clone_successor(last, word)
                continue
            state, last = last, add_state({}, 0, max_lengths[last] + 1)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = suffix_links[state]
            if state >= 0:
                suffix_links[last] = get_or_clone_successor(state, word)
        final_states.append(last)
    return transitions, suffix_links, max_lengths, final_states


class SuffixAutomaton:
    """Matches windows: ``window`` consecutive words of an item, or the whole item if it is shorter.

    Words are zero-based integer ids, and item ``i`` is ``words[offsets[i]:offsets[i + 1]]``.
    """

    def __init__(self, words: np.ndarray, offsets: np.ndarray, window: int) -> None:
        items = [item.tolist() for item in np.split(words, offsets[1:-1]) if len(item)]
        transitions, suffix_links, max_lengths, final_states = _build_automaton(items)
        keys = [
            state << 32 | word
            for state, table in enumerate(transitions)
            for word in table
        ]
        self._moves = pd.Index(keys, dtype=np.int64)
        self._targets = np.array(
            [target for table in transitions for target in table.values()], np.int64
        )
        self._links = np.maximum(suffix_links, 0)
        self._longest = np.array(max_lengths)
        self._window = window
        self._shortest = min([window, *map(len, items)])

        # Each window maps to one state, which stores the window's length. Other states store zero.
        has_full_window = (self._longest >= window) & (
            self._longest[self._links] < window
        )
        self._window_length = np.where(has_full_window, window, 0)
        short_item_states = [
            state for state in final_states if max_lengths[state] < window
        ]
        self._window_length[short_item_states] = self._longest[short_item_states]
        nearest = np.where(
            self._window_length > 0, np.arange(len(suffix_links)), self._links
        )
        while not np.array_equal(nearest[nearest], nearest):
            nearest = nearest[nearest]
        self._nearest_window = nearest

        # A short item contained in a longer item does not count as a window of the longer one.
        starts, ends, states = self.find(words, offsets)
        item_ids = offsets_to_segment_ids(offsets)[starts]
        is_item_window = ends - starts == np.minimum(np.diff(offsets), window)[item_ids]
        state_item_keys = sorted_unique((states << 32 | item_ids)[is_item_window])
        self._items = state_item_keys & 0xFFFFFFFF
        self._item_offsets = lengths_to_offsets(
            np.bincount(state_item_keys >> 32, minlength=len(suffix_links))
        )

    def find(self, words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and state of each window match. Unknown words have negative ids."""
        pos, state, match_length = self._stream(words, offsets)
        matches = [np.empty((3, 0), np.int64)]
        state = self._nearest_window[state]
        while len(active := np.flatnonzero(state)):
            pos = pos[active]
            state = state[active]
            match_length = match_length[active]
            window_length = self._window_length[state]
            matches.append(
                np.stack([pos + 1 - window_length, pos + 1, state])[
                    :, match_length >= window_length
                ]
            )
            state = self._nearest_window[self._links[state]]
        return tuple(np.concatenate(matches, axis=1))

    def items_with(self, states: np.ndarray) -> np.ndarray:
        """Return the indices of the items that contain the window of any of the given states."""
        states = sorted_unique(states)
        starts = self._item_offsets[states]
        return sorted_unique(
            self._items[ranges(starts, self._item_offsets[states + 1] - starts)]
        )

    def _lanes(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split the words into short segments (lanes) for vectorised scanning; return their bounds.

        An unknown word or a new text resets the automaton, and segments too short to contain a
        window are skipped. Long segments are split with an overlap, so that no window is missed.
        """
        is_known = np.concatenate([[False], words >= 0, [False]])
        same_segment = is_known[:-1] & is_known[1:]
        same_segment[offsets] = False
        starts = np.flatnonzero(is_known[1:] & ~same_segment)
        ends = np.flatnonzero(is_known[:-1] & ~same_segment)
        n_lanes = np.maximum((ends - starts - self._shortest) // LANE_WORDS + 1, 0)
        starts = np.repeat(starts, n_lanes) + LANE_WORDS * ranges(0, n_lanes)
        return starts, np.minimum(
            starts + LANE_WORDS + self._window - 1, np.repeat(ends, n_lanes)
        )

    def _stream(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the position, state and length of each match long enough to contain a window."""
        pos, ends = self._lanes(words, offsets)
        state = np.zeros_like(pos)
        match_length = np.zeros_like(pos)
        candidates = [np.empty((3, 0), np.int64)]
        while len(pos):
            pending = np.arange(len(pos))
            while len(pending):
                transition_idx = self._moves.get_indexer(
                    state[pending] << 32 | words[pos[pending]]
                )
                state[pending[transition_idx >= 0]] = self._targets[
                    transition_idx[transition_idx >= 0]
                ]
                pending = pending[transition_idx < 0]
                # The root has no transition for these words, so the increment below gives length zero.
                match_length[pending[state[pending] == 0]] = -1
                pending = pending[state[pending] > 0]
                state[pending] = self._links[state[pending]]
                match_length[pending] = self._longest[state[pending]]
            match_length += 1
            candidates.append(
                np.stack([pos, state, match_length])[:, match_length >= self._shortest]
            )
            active = np.flatnonzero(pos + 1 < ends)
            pos = pos[active] + 1
            ends = ends[active]
            state = state[active]
            match_length = match_length[active]
        return np.concatenate(candidates, axis=1)


register_pickle_by_value(__name__)
