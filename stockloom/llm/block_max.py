"""Exact cosine nearest-neighbour search with a block-max inverted index (Ding and Suel, 2011; Mallia et al., 2024)."""

import numpy as np

from stockloom.llm.arrays import concat_ranges, runs

BLOCK_EXAMPLES = 64

# Round cosine similarities to this many decimals so that ties do not depend on summation order.
DECIMALS = 12


class BlockMaxIndex:
    """Inverted index over sparse unit vectors with non-negative weights.

    Built from parallel arrays of example ids, term ids and weights. Example ids start at 0 and are grouped into blocks
    of consecutive ids. Each posting list is split into segments at block boundaries, and each segment stores its
    maximum weight.
    """

    def __init__(
        self, examples: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
    ):
        order = np.lexsort((examples, terms))
        self.examples = examples[order].astype(np.int32)
        self.weights = weights[order]
        self.starts, self.lengths = runs(terms[order], self.examples // BLOCK_EXAMPLES)
        self.blocks = self.examples[self.starts] // BLOCK_EXAMPLES
        self.maxima = np.maximum.reduceat(self.weights, self.starts)
        self.term_starts = np.searchsorted(
            terms[order][self.starts], np.arange(n_terms + 1)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of up to k examples with positive cosine similarity to a unit query vector.

        Results are sorted by descending similarity, with ties broken by id. Blocks are scored in growing batches, in
        descending order of upper bound, until every remaining bound is below the kth best similarity.
        """
        counts = self.term_starts[terms + 1] - self.term_starts[terms]
        segments = concat_ranges(self.term_starts[terms], counts)
        weights = weights.repeat(counts)
        bounds = np.bincount(
            self.blocks[segments], weights * self.maxima[segments]
        ).round(DECIMALS)
        block_order = np.argsort(-bounds)
        block_ranks = np.argsort(block_order)[self.blocks[segments]]

        top_ids = np.empty(0, np.int32)
        cosines = np.empty(0)
        n_scored = 0
        while n_scored < np.count_nonzero(bounds) and (
            len(top_ids) < k or bounds[block_order[n_scored]] >= cosines[-1]
        ):
            in_batch = (block_ranks >= n_scored) & (
                block_ranks < (n_scored := 4 * n_scored + 4)
            )
            lengths = self.lengths[segments[in_batch]]
            postings = concat_ranges(self.starts[segments[in_batch]], lengths)
            batch_ids, inverse = np.unique(self.examples[postings], return_inverse=True)
            scores = np.bincount(
                inverse, self.weights[postings] * weights[in_batch].repeat(lengths)
            ).round(DECIMALS)
            top_ids = np.append(top_ids, batch_ids)
            cosines = np.append(cosines, scores)
            top_k = np.lexsort((top_ids, -cosines))[:k]
            top_ids, cosines = top_ids[top_k], cosines[top_k]
        return top_ids, cosines
