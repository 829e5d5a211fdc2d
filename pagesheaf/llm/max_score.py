"""Per-segment top-k retrieval using MaxScore, with upper bounds from the joint maxima of term pairs.

MaxScore follows Turtle and Flood, "Query Evaluation: Strategies and Optimizations" (1995). Posting lists are processed
in descending order of their score upper bound. Once the remaining bounds sum to less than the threshold, those lists
are no longer scanned, only probed for candidates that can still reach it.

Summing per-term maxima gives a loose bound, because it assumes that one document attains them all. As in Kumar et al.,
"Top-k Aggregation Using Intersections of Ranked Inputs" (2009), intersecting two lists gives a tighter joint bound.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Postings(NamedTuple):
    """A term's posting list: ascending segment-local document indexes, their impacts and the maximum impact."""

    docs: np.ndarray
    impacts: np.ndarray
    maximum: int

    def impacts_in(self, docs: np.ndarray) -> np.ndarray:
        """Look up the impact for each of ``docs`` by binary search, returning 0 where the term is absent."""
        positions = np.minimum(self.docs.searchsorted(docs), len(self.docs) - 1)
        return self.impacts[positions] * (self.docs[positions] == docs)


class Clause(NamedTuple):
    """One or two query terms, each with its impact multiplier, and an upper bound on their combined score."""

    bound: int
    terms: tuple[tuple[Postings, int], ...]


class Ranking(NamedTuple):
    """The top documents, their scores, and the number of postings scanned or probed to find them."""

    doc_ids: np.ndarray
    scores: np.ndarray
    n_visited: int


def compute_joint_maxima(left: Postings, right: Postings) -> np.ndarray:
    """Return the Pareto frontier of the impact pairs in the intersection of two posting lists.

    For any weighting of the two terms, the top-scoring document that contains both lies on this frontier.
    """
    if len(left.docs) > len(right.docs):
        return compute_joint_maxima(right, left)[:, ::-1]
    probed_impacts = right.impacts_in(left.docs)
    left_impacts = left.impacts[probed_impacts > 0]
    right_impacts = probed_impacts[probed_impacts > 0]
    order = np.argsort(-((left_impacts << 32) + right_impacts))
    left_impacts = left_impacts[order]
    right_impacts = right_impacts[order]
    frontier = np.flatnonzero(np.diff(np.maximum.accumulate(right_impacts), prepend=0))
    return np.column_stack((left_impacts[frontier], right_impacts[frontier]))


def build_clauses(
    terms: dict[int, tuple[Postings, int]], pairs: Iterable[tuple[int, int, list]]
) -> list[Clause]:
    """Partition a query's ``terms`` into clauses, greedily choosing the ``pairs`` that tighten the bound most.

    Each pair consists of two keys of ``terms`` and their :func:`compute_joint_maxima` result.
    """
    term_bounds = {
        term: postings.maximum * factor for term, (postings, factor) in terms.items()
    }
    candidates = []
    for left, right, maxima in pairs:
        joint_scores = (
            left_impact * terms[left][1] + right_impact * terms[right][1]
            for left_impact, right_impact in maxima
        )
        bound = max(term_bounds[left], term_bounds[right], *joint_scores)
        candidates.append(
            (term_bounds[left] + term_bounds[right] - bound, bound, left, right)
        )
    pair_clauses = []
    for bound_reduction, bound, left, right in sorted(candidates, reverse=True):
        if bound_reduction and left in term_bounds and right in term_bounds:
            pair_clauses.append(Clause(bound, (terms[left], terms[right])))
            del term_bounds[left], term_bounds[right]
    return pair_clauses + [
        Clause(bound, (terms[term],)) for term, bound in term_bounds.items()
    ]


def find_top_documents(
    clauses: list[Clause], doc_ids: np.ndarray, depth: int, threshold: int
) -> Ranking:
    """Return a segment's top ``depth`` documents scoring at least ``threshold``, breaking ties by ascending ID."""
    pending = sorted(clauses, key=lambda clause: clause.bound)
    remaining_bound = sum(clause.bound for clause in pending)
    scores = np.zeros(len(doc_ids), np.int64)
    n_visited = 0
    while pending and remaining_bound >= threshold:
        clause = pending.pop()
        remaining_bound -= clause.bound
        for postings, factor in clause.terms:
            scores[postings.docs] += factor * postings.impacts
            n_visited += len(postings.docs)
        threshold = _update_threshold(threshold, scores, depth)

    candidates = np.flatnonzero(scores >= threshold - remaining_bound).astype(np.uint16)
    scores = scores[candidates]
    while pending and len(candidates):
        clause = pending.pop()
        remaining_bound -= clause.bound
        for postings, factor in clause.terms:
            scores += factor * postings.impacts_in(candidates)
            n_visited += len(candidates)
        threshold = _update_threshold(threshold, scores, depth)
        is_competitive = scores >= threshold - remaining_bound
        candidates = candidates[is_competitive]
        scores = scores[is_competitive]
    top_indexes = np.lexsort((doc_ids[candidates], -scores))[:depth]
    return Ranking(doc_ids[candidates[top_indexes]], scores[top_indexes], n_visited)


def _update_threshold(threshold: int, scores: np.ndarray, depth: int) -> int:
    """Raise the threshold to the ``depth``-th highest score, if greater. Safe because partial scores only increase."""
    higher_scores = scores[scores > threshold]
    return (
        int(np.partition(higher_scores, -depth)[-depth])
        if len(higher_scores) >= depth
        else threshold
    )
