"""Ridge-penalised logistic regression on every term of many sparse texts.

A text is described by which of its words, and which short runs of letters in
them, it holds. No term is left out. The penalty on a term's weight falls with
the evidence that its share of texts differs between the classes, so a few
clear words outweigh the thousands of chance words of a long text, and rare
forms of a word share what their letters have in common.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.linear import logistic
from ledgerloom.llm.word_hashes import PUNCTUATION, span_hashes, text_bytes, word_spans

# Words take the lower half of the term numbers, runs of letters the upper half.
HALF_BITS = 20
TERMS = 1 << (HALF_BITS + 1)

RIDGE = 0.02

# Standard errors between the classes at which a term's weight has the plain penalty.
CLEAR = 6.0

# Entries that a thread sums at once.
BLOCK = 1 << 19
THREADS = 4

# Letters and digits with A-Z in lower case; every separator as zero.
_FOLDED = np.where(PUNCTUATION, 0, np.arange(256)).astype(np.uint64)
_FOLDED[0x41:0x5B] += np.uint64(0x20)


class Texts(NamedTuple):
    """Distinct terms of texts one after the other; text i has ``terms[bounds[i]:bounds[i + 1]]``."""

    terms: np.ndarray
    bounds: np.ndarray


class Weights(NamedTuple):
    terms: np.ndarray  # a weight for every term number
    others: np.ndarray  # weights of further features; the last one is the intercept


def terms_of_texts(texts: pa.Array) -> Texts:
    """The distinct words, and runs of five bytes within words and their borders, of each text."""
    end, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    spaced = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), end, space)
    data, offsets = text_bytes(spaced)
    starts, ends = word_spans(data, offsets, PUNCTUATION)
    words = span_hashes(data, starts, ends) >> np.uint64(64 - HALF_BITS)

    folded = np.concatenate([np.zeros(1, np.uint64), _FOLDED[data], np.zeros(3, np.uint64)])
    inside = folded != 0
    places = np.flatnonzero(inside[1:-3] & inside[2:-2] & inside[3:-1])
    runs = folded[:-4].copy()
    for k in range(1, 5):
        runs |= folded[k : len(folded) - 4 + k] << np.uint64(8 * k)
    runs = (runs[places] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HALF_BITS)

    # Small numbers sort faster.
    kind = np.uint32 if len(texts) < 1 << (31 - HALF_BITS) else np.uint64
    row = np.arange(len(texts), dtype=kind) << kind(HALF_BITS + 1)
    both = np.concatenate(
        [
            np.repeat(row, np.diff(np.searchsorted(starts, offsets))) | words.astype(kind),
            np.repeat(row, np.diff(np.searchsorted(places, offsets))) | runs.astype(kind) | kind(1 << HALF_BITS),
        ]
    )
    both.sort()
    both = both[np.append(True, both[1:] != both[:-1])] if len(both) else both
    bounds = np.append(np.searchsorted(both, row), len(both))
    return Texts((both & kind(TERMS - 1)).astype(np.int32), bounds)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run of values; an empty run gives 0."""
    total = np.zeros(len(bounds) - 1)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        total[filled] = np.add.reduceat(values, bounds[filled])
    return total


class TermTable:
    """Which text holds which term, laid out for sums by text and by term."""

    def __init__(self, texts: Texts):
        count = np.bincount(texts.terms, minlength=TERMS)
        # Common terms come first, so that most lookups stay in the processor's cache.
        self.terms = np.argsort(-count, kind="stable")[: np.count_nonzero(count)]
        number = np.zeros(TERMS, np.int32)
        number[self.terms] = np.arange(len(self.terms))
        self.columns, self.bounds = number[texts.terms], texts.bounds
        self.column_bounds = np.append(0, np.cumsum(count[self.terms]))
        self.rows = np.zeros(len(self.columns), np.int32)
        free = self.column_bounds[:-1].copy()
        for at in range(0, len(self.columns), BLOCK):  # sorting all at once would take much memory
            columns = self.columns[at : at + BLOCK]
            order = np.argsort(columns, kind="stable")
            held, first, times = np.unique(columns[order], return_index=True, return_counts=True)
            places = np.arange(len(columns)) + np.repeat(free[held] - first, times)
            self.rows[places] = np.searchsorted(self.bounds, order + at, "right") - 1
            free[held] += times
        self.threads = ThreadPoolExecutor(THREADS)

    def by_text(self, of_terms: np.ndarray) -> np.ndarray:
        return self._looked_up(of_terms, self.columns, self.bounds)

    def by_term(self, of_texts: np.ndarray) -> np.ndarray:
        return self._looked_up(of_texts, self.rows, self.column_bounds)

    def _looked_up(self, values: np.ndarray, places: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Sums of ``values[places]`` between the bounds, block by block, so that little memory is needed."""
        cuts = np.searchsorted(bounds, np.arange(0, len(places), BLOCK))
        cuts = np.unique(np.append(cuts, [0, len(bounds) - 1]))

        def block(first: int, last: int) -> np.ndarray:
            at, end = bounds[first], bounds[last]
            return sums(values[places[at:end]], bounds[first : last + 1] - at)

        return np.concatenate([np.zeros(0), *self.threads.map(block, cuts[:-1], cuts[1:])])


def evidence(table: TermTable, positive: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Squared distance between the classes of each term's share of texts, 1 at ``CLEAR`` standard errors."""
    n1, n0 = (positive & used).sum(), (~positive & used).sum()
    with_positive, in_all = table.by_term((positive & used).astype(float)), table.by_term(used.astype(float))
    share = in_all / (n1 + n0)
    error = np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0)) + 1e-12
    return np.minimum(((with_positive / n1 - (in_all - with_positive) / n0) / error / CLEAR) ** 2, 5.0)


def fit_terms(
    table: TermTable, others: np.ndarray, positive: np.ndarray, used: np.ndarray, ridge: float = RIDGE
) -> Weights:
    """Fit on the texts marked in ``used`` by Newton's method, each step by conjugate gradients.

    ``others`` has a column for each further feature. Texts of one class only
    give a constant chance. Products are summed plainly: on such sizes the threads
    of a matrix library would mostly wait for each other.
    """
    n1, n0 = int((positive & used).sum()), int((~positive & used).sum())
    found = Weights(np.zeros(TERMS, np.float32), np.zeros(others.shape[1] + 1))
    found.others[-1] = np.log((n1 + 0.5) / (n0 + 0.5))
    if n1 == 0 or n0 == 0:
        return found
    scale, size = evidence(table, positive, used), len(table.terms)
    design = np.column_stack([others, np.ones(len(others))])
    penalty = np.append(np.full(size, ridge), np.full(design.shape[1], 1e-3))
    weights = np.append(np.zeros(size), found.others)

    def by_text(w: np.ndarray) -> np.ndarray:
        return table.by_text(w[:size] * scale) + (design * w[size:]).sum(axis=1)

    def by_weight(r: np.ndarray) -> np.ndarray:
        return np.append(table.by_term(r) * scale, (design * r[:, None]).sum(axis=0))

    def loss(scores: np.ndarray, w: np.ndarray) -> float:
        return float(((np.logaddexp(0, scores) - positive * scores) * used).sum() + (penalty * w * w).sum() / 2)

    scores = by_text(weights)
    start = value = loss(scores, weights)
    for _ in range(25):
        chance = logistic(scores)
        curve = chance * (1 - chance) * used
        diagonal = np.append(table.by_term(curve) * scale**2, (design**2 * curve[:, None]).sum(axis=0)) + penalty
        rest = -by_weight((chance - positive) * used) - penalty * weights
        step, moved = np.zeros(len(weights)), np.zeros(len(scores))
        ahead = rest / diagonal
        left = first = (rest * ahead).sum()
        for _ in range(25):
            if left <= 0.03 * first or left == 0:
                break
            along = by_text(ahead)
            bent = by_weight(curve * along) + penalty * ahead
            far = left / (ahead * bent).sum()
            step, moved, rest = step + far * ahead, moved + far * along, rest - far * bent
            before, left = left, (rest * rest / diagonal).sum()
            ahead = rest / diagonal + left / before * ahead
        part = 1.0
        while part > 1e-6 and loss(scores + part * moved, weights + part * step) > value:
            part /= 2
        weights, scores = weights + part * step, scores + part * moved
        before, value = value, loss(scores, weights)
        if before - value <= 1e-3 * start:
            break
    found.terms[table.terms] = weights[:size] * scale
    return Weights(found.terms, weights[size:])


def chance_of(texts: Texts | TermTable, others: np.ndarray, weights: Weights) -> np.ndarray:
    """The chance that each text is in the class."""
    if isinstance(texts, TermTable):
        own = texts.by_text(weights.terms[texts.terms].astype(np.float64))
    else:
        own = sums(weights.terms[texts.terms].astype(np.float64), texts.bounds)
    return logistic(own + others @ weights.others[:-1] + weights.others[-1])
