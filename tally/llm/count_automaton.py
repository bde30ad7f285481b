"""Weighted acyclic automata that hold how often runs of two and three words occur.

Arcs carry a word and a count. A state stands for the two words that lead to it and holds the count
of that pair; its arcs hold the counts of the triples that go on from it, and all of them end in the
same final state. States are kept in order of their words, arcs in order of their state and word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tally.llm.shingles import mix


class CountAutomaton(NamedTuple):
    """States (`first`, `second`, `count`, number of `arcs`) and the arcs' words and counts, end to end."""

    first: np.ndarray
    second: np.ndarray
    count: np.ndarray
    arcs: np.ndarray
    word: np.ndarray
    arc_count: np.ndarray


TYPES = CountAutomaton("u8", "u8", "u4", "u4", "u8", "u4")


def from_words(words: np.ndarray, phrases: np.ndarray) -> CountAutomaton:
    """Build the automaton of a word sequence; runs don't go from one number in `phrases` to the next."""
    known, ids = np.unique(words, return_inverse=True)
    at = np.flatnonzero(phrases[1:] == phrases[:-1])
    pairs, state, count = np.unique(ids[at] << 32 | ids[at + 1], return_inverse=True, return_counts=True)
    # Two pairs in a row make a triple.
    longer = np.flatnonzero(at[1:] == at[:-1] + 1)
    triples, arc_count = np.unique(state[longer] << 32 | ids[at[longer] + 2], return_counts=True)
    arcs = np.bincount(triples >> 32, minlength=len(pairs))
    return CountAutomaton(known[pairs >> 32], known[pairs & 0xFFFFFFFF], count, arcs, known[triples & 0xFFFFFFFF], arc_count)


def by_prefix(automaton: CountAutomaton, ranges: int) -> Iterator[tuple[int, CountAutomaton]]:
    """Cut an automaton into ranges of its states' two words, so that equal prefixes get equal numbers."""
    number = (mix(automaton.first + mix(automaton.second)) % np.uint64(ranges)).astype(np.int64)
    order, owner = np.argsort(number, kind="stable"), np.repeat(number, automaton.arcs)
    arc_order = np.argsort(owner, kind="stable")
    states, arcs = [field[order] for field in automaton[:4]], [field[arc_order] for field in automaton[4:]]
    held = np.flatnonzero(np.bincount(number, minlength=ranges))
    cuts, arc_cuts = np.searchsorted(number[order], [held, held + 1]), np.searchsorted(owner[arc_order], [held, held + 1])
    for which, a, b, c, d in zip(held.tolist(), *cuts.tolist(), *arc_cuts.tolist(), strict=True):
        yield which, CountAutomaton(*(field[a:b] for field in states), *(field[c:d] for field in arcs))


def _new(*keys: np.ndarray) -> np.ndarray:
    """Where sorted rows start a new key."""
    return np.concatenate([[True], np.any([key[1:] != key[:-1] for key in keys], axis=0)]) if len(keys[0]) else np.empty(0, dtype=bool)


def union(automata: Sequence[CountAutomaton]) -> CountAutomaton:
    """One automaton with the counts of all of them added up."""
    first, second, count, arcs, word, arc_count = (np.concatenate(field) for field in zip(*automata, strict=True))
    order = np.lexsort((second, first))
    new = _new(first[order], second[order])
    state = np.empty(len(order), dtype=np.int64)
    state[order] = np.cumsum(new) - 1
    owner = np.repeat(state, arcs)
    arc_order = np.lexsort((word, owner))
    new_arc = _new(owner[arc_order], word[arc_order])
    total = lambda values, starts: np.add.reduceat(values.astype(np.int64), np.flatnonzero(starts)) if len(values) else values.astype(np.int64)
    return CountAutomaton(first[order][new], second[order][new], total(count[order], new),
                          np.bincount(owner[arc_order][new_arc], minlength=int(new.sum())),
                          word[arc_order][new_arc], total(arc_count[arc_order], new_arc))
