"""A vocabulary as a minimal acyclic transducer from terms to their places in sorted order.

It is built from sorted keys, one at a time. States that no later key can change are merged with
equal ones at once, so beginnings and endings are stored once. Each step adds the number of keys
that sort before the branch taken; over a whole key these add up to the key's ordinal.

The steps lie in flat arrays that many words can follow side by side with NumPy: the step of
``state`` on ``byte`` is at ``start[state] + byte`` if that slot belongs to ``state``.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

END = 32
ALPHABET = 256


def compile_terms(keys: Iterable[bytes]) -> tuple[np.ndarray, ...]:
    """The arrays of a transducer over sorted, distinct keys without spaces.

    States with many steps are placed first; those with one step then fill the gaps.
    """
    states, sizes = _minimal_states(keys)
    taken, start = bytearray(2 * ALPHABET), np.zeros(len(states) + 1, np.int32)
    free = at = 0
    steps_before = ALPHABET
    for number in sorted(range(len(states)), key=lambda n: -len(states[n])):
        letters = [byte for byte, _ in states[number]]
        if not letters:
            break
        free = taken.index(0, free)
        at = free if len(letters) < steps_before or len(letters) == 1 else at
        steps_before = len(letters)
        while any(taken[at - letters[0] + byte] for byte in letters):
            at += 1
            if at + 2 * ALPHABET > len(taken):
                taken.extend(bytes(len(taken)))
        for byte in letters:
            taken[at - letters[0] + byte] = 1
        start[number] = at - letters[0]
    # A slot before the first one is among the last ones, which belong to no state.
    owner, target, before = (np.full(len(taken) + ALPHABET, fill, np.int32) for fill in (-1, 0, 0))
    for number, steps in enumerate(states):
        passed = 0
        for byte, after in steps:
            slot = start[number] + byte
            owner[slot], target[slot], before[slot] = number, after, passed
            passed += sizes[after]
    return start, owner, target, before


class TermTransducer:
    """Ordinals of the keys from which the arrays were compiled."""

    def __init__(self, start: np.ndarray, owner: np.ndarray, target: np.ndarray, before: np.ndarray):
        self.start, self.owner, self.target, self.before = start, owner, target, before
        self.root, self.dead = len(start) - 2, len(start) - 1

    def enter(self, beginning: bytes) -> tuple[int, int]:
        """State and ordinal so far after the first bytes of a key."""
        state, ordinal = self.root, 0
        for byte in beginning:
            slot = self.start[state] + byte
            if self.owner[slot] != state:
                return self.dead, 0
            state, ordinal = int(self.target[slot]), ordinal + int(self.before[slot])
        return state, ordinal

    def ordinals(self, data: np.ndarray, starts: np.ndarray, states: np.ndarray, ordinals: np.ndarray) -> np.ndarray:
        """Ordinal of each word of ``data``, or -1; every word begins in its own state and ends at a space."""
        found = np.full(len(starts), -1, np.int64)
        word, at = np.arange(len(starts)), starts
        while len(word):
            byte = data[at]
            slot = self.start[states] + byte
            known = np.flatnonzero(self.owner[slot] == states)
            word, at, slot, ordinals = word[known], at[known] + 1, slot[known], ordinals[known]
            ordinals = ordinals + self.before[slot]
            ended = byte[known] == END
            found[word[ended]] = ordinals[ended]
            going = ~ended
            word, at, states, ordinals = word[going], at[going], self.target[slot[going]], ordinals[going]
        return found


def _minimal_states(keys: Iterable[bytes]) -> tuple[list[tuple[tuple[int, int], ...]], list[int]]:
    """The steps of every state and the number of keys that end beyond it; the root comes last."""
    known: dict[tuple, int] = {(): 0}
    sizes, open_states, last = [1], [[]], b""

    def close(depth: int) -> None:
        while len(open_states) > depth + 1:
            steps = tuple(open_states.pop())
            number = known.setdefault(steps, len(sizes))
            if number == len(sizes):
                sizes.append(sum(sizes[after] for _, after in steps))
            open_states[-1].append((last[len(open_states) - 1], number))

    for key in keys:
        key += bytes([END])
        shared = next((i for i, (a, b) in enumerate(zip(last, key)) if a != b), 0)
        close(shared)
        open_states += [[] for _ in range(len(key) - shared)]
        last = key
    close(0)
    root = tuple(open_states[0])
    return [*known, root], [*sizes, sum(sizes[after] for _, after in root)]
