"""Per-task trie for similarity-joining a bounded number of sets to any number of probe sets."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, pairwise

import numpy as np

from tallyhouse.llm.arrays import expand_segments


@dataclass(frozen=True)
class TokenSets:
    """Token sets in flat arrays, with set ``s`` stored as ``tokens[offsets[s]:offsets[s + 1]]``.

    Each slice is non-empty and sorted ascending. It may omit tokens that occur in no other set;
    ``sizes[s]`` is the full set size, including omitted tokens.
    """

    tokens: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class _Node:
    """A trie node: its incoming edge's tokens, the sets ending here, and subtree pruning bounds."""

    edge: np.ndarray
    ending: list[int]
    children: list["_Node"]
    longest_rest: int
    least_size: int


class SetTrie:
    """A path-compressed trie (radix tree) that stores each set as its sorted token sequence."""

    def __init__(self, sets: TokenSets) -> None:
        self.vocabulary, ranks = np.unique(sets.tokens, return_inverse=True)
        self._sizes = sets.sizes
        self._roots: list[_Node] = []

        paths = [ranks[start:end] for start, end in pairwise(sets.offsets)]
        sorted_ids = sorted(
            range(len(paths)), key=lambda set_id: paths[set_id].astype(">u4").tobytes()
        )
        stack = [(self._roots, sorted_ids, 0)]
        while stack:
            siblings, set_ids, depth = stack.pop()
            next_tokens = {set_id: paths[set_id][depth] for set_id in set_ids}
            for _, branch in groupby(set_ids, next_tokens.get):
                subtree_ids = list(branch)
                prefix_length = _common_prefix_length(
                    paths[subtree_ids[0]], paths[subtree_ids[-1]]
                )
                node = _Node(
                    edge=paths[subtree_ids[0]][depth:prefix_length],
                    ending=[
                        set_id
                        for set_id in subtree_ids
                        if len(paths[set_id]) == prefix_length
                    ],
                    children=[],
                    longest_rest=max(len(paths[set_id]) for set_id in subtree_ids)
                    - prefix_length,
                    least_size=sets.sizes[subtree_ids].min(),
                )
                siblings.append(node)
                stack.append(
                    (node.children, subtree_ids[len(node.ending) :], prefix_length)
                )

    def similar(self, probes: TokenSets, threshold: Fraction) -> np.ndarray:
        """Return a (stored set, probe) mask of pairs with Jaccard similarity >= ``threshold``.

        All probes traverse the trie together, so the overlap with an edge is computed once for all
        sets below it. A probe is pruned from a subtree as soon as its remaining tokens, or the
        longest remaining path, cannot supply the overlap required by the subtree's smallest set.
        """
        membership = self._membership(probes)
        probe_count = len(probes.sizes)
        count_remaining = _RemainingTokenCounter(probes, self.vocabulary)
        min_ratio = threshold / (1 + threshold)

        def meets_threshold(
            overlap: np.ndarray, probe_ids: np.ndarray, size: int
        ) -> np.ndarray:
            return (
                overlap * min_ratio.denominator
                >= (probes.sizes[probe_ids] + size) * min_ratio.numerator
            )

        is_similar = np.zeros((len(self._sizes), probe_count), bool)
        all_probe_ids = np.arange(probe_count)
        initial_overlap = np.zeros(probe_count, np.int64)
        stack = [(root, all_probe_ids, initial_overlap) for root in self._roots]
        while stack:
            node, probe_ids, overlap = stack.pop()
            overlap = (
                overlap + membership[node.edge].sum(axis=0, dtype=np.int32)[probe_ids]
            )
            for set_id in node.ending:
                is_similar[set_id, probe_ids] = meets_threshold(
                    overlap, probe_ids, self._sizes[set_id]
                )
            if node.children:
                max_overlap = overlap + np.minimum(
                    count_remaining(probe_ids, node.edge[-1]), node.longest_rest
                )
                is_candidate = meets_threshold(max_overlap, probe_ids, node.least_size)
                if is_candidate.any():
                    probe_ids, overlap = probe_ids[is_candidate], overlap[is_candidate]
                    stack += [(child, probe_ids, overlap) for child in node.children]
        return is_similar

    def _membership(self, probes: TokenSets) -> np.ndarray:
        """Return a (vocabulary token, probe) mask of which probes contain each token."""
        probe_ids, _ = expand_segments(np.diff(probes.offsets))
        ranks = np.searchsorted(self.vocabulary, probes.tokens)
        in_vocabulary = self.vocabulary.take(ranks, mode="clip") == probes.tokens
        membership = np.zeros((len(self.vocabulary), len(probes.sizes)), bool)
        membership[ranks[in_vocabulary], probe_ids[in_vocabulary]] = True
        return membership


class _RemainingTokenCounter:
    """Counts the tokens in each probe that sort after a given vocabulary token."""

    def __init__(self, probes: TokenSets, vocabulary: np.ndarray) -> None:
        probe_ids, _ = expand_segments(np.diff(probes.offsets))
        self._places = probe_ids << 32 | np.searchsorted(vocabulary, probes.tokens)
        self._ends = probes.offsets[1:]

    def __call__(self, probe_ids: np.ndarray, rank: int) -> np.ndarray:
        return self._ends[probe_ids] - np.searchsorted(
            self._places, probe_ids << 32 | rank, side="right"
        )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.argmax(np.append(left[:min_length] != right[:min_length], True)))
