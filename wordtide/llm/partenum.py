"""PartEnum set signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins").

Similar sets in a size band have a Hamming distance of at most k. Each band splits the domain into
more than k / 2 partitions, so at least one partition contains at most one difference. Partitions
are split into cells, and every subset that omits one cell yields a signature: a hash of the set's
elements in those cells. The subset that omits the differing cell is identical for both sets.

Unmodified, the scheme would pair all sets that have an empty or boilerplate-only subset. To avoid
this, we use twice the required number of partitions and apply prefix filtering: signatures are
sorted from rare to common, and each set keeps the shortest prefix that k differences cannot fully
invalidate. Two similar sets then both keep their first shared signature, so there are still no
false negatives.
"""

from __future__ import annotations

import itertools

import numpy as np

from wordtide.llm.vectorized import mix64

CELLS = 3

# Each band covers set sizes up to a power of two. Small sets share the lowest band, which has
# enough partitions to keep their few elements separate.
MIN_SIZE_BAND = 7

_SUBSETS = np.array(list(itertools.combinations(range(CELLS), CELLS - 1)))


def _size_band(size: int) -> int:
    return max(MIN_SIZE_BAND, (size - 1).bit_length())


def _max_differences(combined_size: int, threshold_pct: int) -> int:
    return combined_size * (100 - threshold_pct) // (100 + threshold_pct)


def _partition_signatures(
    elements: np.ndarray,
    doc_freqs: np.ndarray,
    band: int,
    threshold_pct: int,
    max_distance: int,
) -> np.ndarray:
    num_partitions = _max_differences(2 * 2**band, threshold_pct) + 1
    cell_ids = elements % (num_partitions * CELLS)
    hash_sums = np.zeros(num_partitions * CELLS, dtype=np.int64)
    np.add.at(hash_sums, cell_ids, elements)
    # A signature is at most as frequent as its rarest element. Empty signatures sort last.
    min_freqs = np.full(
        num_partitions * CELLS, np.iinfo(doc_freqs.dtype).max, dtype=doc_freqs.dtype
    )
    np.minimum.at(min_freqs, cell_ids, doc_freqs)
    hash_sums = hash_sums.reshape(-1, CELLS)[:, _SUBSETS].sum(axis=2).ravel()
    min_freqs = min_freqs.reshape(-1, CELLS)[:, _SUBSETS].min(axis=2).ravel()

    # One difference invalidates all but one of a partition's signatures; the last needs a second.
    order = np.argsort(min_freqs, kind="stable")
    ranks = np.argsort(order).reshape(num_partitions, -1)
    cutoff_ranks = np.sort(np.concatenate([ranks.min(axis=1), ranks.max(axis=1)]))
    prefix = order[: cutoff_ranks[max_distance] + 1]
    prefix = prefix[min_freqs[prefix] > 1]
    return hash_sums[prefix] + mix64(prefix + (band << 40))


def signatures(
    elements: np.ndarray, doc_freqs: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Compute the signature hashes of a set.

    Two sets share a signature if their Jaccard similarity is at least ``threshold_pct`` percent.

    ``elements`` holds the element hashes of a non-empty set. ``doc_freqs`` is an upper bound on the
    number of sets containing each element, and an element's bound must be the same in every set.
    """
    size = len(elements)
    max_match_size = size * 100 // threshold_pct
    overlap_bound = (
        int(np.count_nonzero(doc_freqs > 1)) * (100 - threshold_pct) // threshold_pct
    )
    band_signatures = []
    for band in range(_size_band(size), _size_band(max_match_size) + 1):
        size_bound = _max_differences(
            size + min(max_match_size, 2**band), threshold_pct
        )
        band_signatures.append(
            _partition_signatures(
                elements, doc_freqs, band, threshold_pct, min(size_bound, overlap_bound)
            )
        )
    return np.concatenate(band_signatures)
