"""Minimal acyclic finite-state transducer (FST) that maps the terms of a sorted vocabulary to ordinals.

Terms share prefixes and suffixes, and the outputs along a term's path sum to the number of terms that
precede it (Lucchesi and Kowaltowski, 1993). Every term is terminated by an arc for the NUL byte, which
sorts first and must not appear within a term.
"""

from collections.abc import Iterable
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

from shelfshift.llm.arrays import sizes_to_offsets


class Arcs(NamedTuple):
    """Storage format of a transducer: each state's out-degree, and all arcs sorted by state and label.

    State 0 is the accepting state and the last is the start state. `terms` counts the terms reachable from each state.
    """

    degrees: np.ndarray
    terms: np.ndarray
    labels: np.ndarray
    targets: np.ndarray


def build_transducer(terms: Iterable[bytes]) -> Arcs:
    """Build a minimal transducer in one pass from distinct terms in ascending order (Daciuk et al., 2000).

    Only the most recent term's path is mutable. States past its common prefix with the next term are
    frozen, and each is replaced by an equivalent registered state if one exists.
    """
    state_registry: dict[tuple[int, ...], int] = {(): 0}
    path: list[list[int]] = [[]]
    term_counts, prev_term = [1], b""

    def freeze_state(arcs: list[int]) -> int:
        if (
            state := state_registry.setdefault(tuple(arcs), len(state_registry))
        ) == len(term_counts):
            term_counts.append(sum(map(term_counts.__getitem__, arcs[1::2])))
        return state

    def freeze_suffix(depth: int) -> None:
        for label in reversed(prev_term[depth:]):
            state = freeze_state(path.pop())
            path[-1] += label, state

    for term in terms:
        if 0 in term or (term := term + b"\0") <= prev_term:
            raise ValueError("Terms must ascend, and none may hold the byte 0.")
        prefix_len = len(commonprefix((prev_term, term)))
        freeze_suffix(prefix_len)
        path += ([] for _ in term[prefix_len:])
        prev_term = term
    if not prev_term:
        raise ValueError("A transducer needs at least one term.")
    freeze_suffix(0)
    freeze_state(path[0])
    labels, targets = (
        np.array([value for arcs in state_registry for value in arcs], np.int32)
        .reshape(-1, 2)
        .T
    )
    return Arcs(
        np.array([len(arcs) // 2 for arcs in state_registry], np.int32),
        np.array(term_counts, np.int32),
        labels,
        targets,
    )


class Transducer:
    """In-memory layout of `Arcs` for vectorized term lookups.

    Each state has a label bitmap of four 64-bit words. A popcount of the bits at or above an input byte locates
    its arc, or the next greater one if it has none. Each state's arcs are followed by a sentinel arc whose output
    is the state's total term count.
    """

    def __init__(self, arcs: Arcs):
        source_states = np.repeat(np.arange(len(arcs.degrees)), arcs.degrees)
        self.labels = np.zeros(4 * len(arcs.degrees), np.uint64)
        np.bitwise_or.at(
            self.labels,
            4 * source_states + (arcs.labels >> 6),
            1 << (arcs.labels & 63).astype(np.uint64),
        )
        cumulative_arcs = np.cumsum(np.bitwise_count(self.labels), dtype=np.int32)
        self.stops = cumulative_arcs + np.arange(len(self.labels), dtype=np.int32) // 4

        state_offsets = sizes_to_offsets(arcs.degrees + 1)
        arc_idx = np.arange(len(source_states)) + source_states
        self.targets, term_counts = np.zeros((2, state_offsets[-1]), np.int32)
        self.targets[arc_idx], term_counts[arc_idx] = (
            4 * arcs.targets,
            arcs.terms[arcs.targets],
        )
        prefix_sums = sizes_to_offsets(term_counts)
        self.outputs = (
            prefix_sums[:-1]
            - np.repeat(prefix_sums[state_offsets[:-1]], arcs.degrees + 1)
        ).astype(np.int32)

    def walk(
        self, text: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the NUL-terminated byte string at each offset in `starts`.

        Return the number of terms that sort before each string, and a mask of exact matches.
        """
        ordinals = np.zeros(len(starts), np.int32)
        is_match = np.zeros(len(starts), bool)
        active = np.arange(len(starts))
        word_idx = np.full(len(starts), len(self.labels) - 4)
        output_sums = ordinals.copy()
        while len(active):
            byte = text.take(starts)
            word_idx = (word_idx + (byte >> 6)).astype(np.intp, copy=False)
            upper_bits = self.labels.take(word_idx) >> (byte & 63)
            arc_idx = (self.stops.take(word_idx) - np.bitwise_count(upper_bits)).astype(
                np.intp
            )
            output_sums += self.outputs.take(arc_idx)
            has_arc = (upper_bits & 1).astype(bool)
            can_advance = has_arc & (byte > 0)
            finished = np.flatnonzero(~can_advance)
            remaining = np.flatnonzero(can_advance)
            result_idx = active.take(finished)
            ordinals[result_idx], is_match[result_idx] = output_sums.take(
                finished
            ), has_arc.take(finished)
            active = active.take(remaining)
            output_sums = output_sums.take(remaining)
            starts = starts.take(remaining) + 1
            word_idx = self.targets.take(arc_idx.take(remaining))
        return ordinals, is_match
