"""A minimal acyclic automaton from words to numbers, as flat arrays that tasks map into memory.

Words that end alike share states, so a lexicon takes far less room than its words.
Every transition also holds how many words sort before those it leads to; summed
along a word's path that gives the word's number, under which its output is stored.
"""

from __future__ import annotations

import numpy as np


def build(words: list[bytes]) -> np.ndarray:
    """The automaton of distinct, non-empty, ascending words.

    One row for each transition, in order of ``key``: the state it leaves times 256
    plus its byte. ``skip`` has the words before it, ``target`` the state it enters,
    times two, plus one if a word ends there. State 0 is the start.
    """
    registry: dict[tuple, int] = {}
    states: list[tuple] = []  # per state: its (byte, target, words below the target)
    below: list[int] = []
    path: list[list] = [[False, []]]  # open states along the last word: is a word, finished children

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, children = path.pop()
            shape = (final, tuple(children))
            if shape not in registry:
                registry[shape] = len(states)
                states.append(shape)
                below.append(final + sum(below[target] for _, target in children))
            parent = path[-1][1]
            parent[-1] = (parent[-1], registry[shape])

    last = b""
    for word in words:
        common = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close(common)
        for byte in word[common:]:
            path[-1][1].append(byte)
            path.append([False, []])
        path[-1][0] = True
        last = word
    close(0)
    rows = []
    # numbers run from the start, which was finished last
    for state, (final, children) in enumerate([(False, tuple(path[0][1])), *states]):
        skip = int(final)
        for byte, target in children:
            rows.append((state * 256 + byte, skip, 2 * (target + 1) + states[target][0]))
            skip += below[target]
    return np.array(sorted(rows), [("key", "<u4"), ("skip", "<u4"), ("target", "<u4")])


def find(automaton: np.ndarray, words: list[bytes]) -> np.ndarray:
    """Each word's number in the lexicon, -1 if it isn't there. All words advance together, byte by byte."""
    numbers = np.full(len(words), -1)
    if not len(automaton) or not words:
        return numbers
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer(b"".join(words), np.uint8)
    alive = np.nonzero(lengths)[0]  # the empty word is in no lexicon
    starts, ends = (np.cumsum(lengths) - lengths)[alive], lengths[alive]
    state, number = np.zeros(len(alive), np.int64), np.zeros(len(alive), np.int64)
    keys = automaton["key"]
    for at in range(int(lengths.max())):
        key = state * 256 + letters[starts + at]
        row = np.minimum(np.searchsorted(keys, key.astype(np.uint32)), len(keys) - 1)
        known = keys[row] == key
        row, alive, starts, ends, number = row[known], alive[known], starts[known], ends[known], number[known]
        number = number + automaton["skip"][row]
        target = automaton["target"][row].astype(np.int64)
        done = ends == at + 1
        accepted = done & (target % 2 == 1)
        numbers[alive[accepted]] = number[accepted]
        alive, starts, ends, number, state = (x[~done] for x in (alive, starts, ends, number, target // 2))
    return numbers
