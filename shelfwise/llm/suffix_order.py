"""Sorting the suffixes of a byte string by the difference-cover method."""

from __future__ import annotations

import numpy as np

#: Three names of fewer than 2^21 each fit into one 64-bit key.
MOST_SYMBOLS = (1 << 21) - 8


def names_of(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Number the distinct keys from 1 on, in order."""
    distinct, names = np.unique(keys, return_inverse=True)
    return names.astype(np.int64) + 1, len(distinct)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` in alphabetic order.

    ``text`` holds whole numbers from 1 to MOST_SYMBOLS.  Suffixes that start at
    positions 1 and 2 modulo 3 are the sample.  Their first three symbols are
    sorted and named; if names repeat, the string of names is sorted the same
    way.  The remaining suffixes follow from their first symbol and the sampled
    suffix behind it, and are merged in.
    """
    n = len(text)
    if n > MOST_SYMBOLS:
        raise ValueError("the text is too long for one call")
    if n < 3:
        return np.array(sorted(range(n), key=lambda at: tuple(text[at:])), np.int64)
    symbols = np.concatenate([text, np.zeros(4)]).astype(np.int64)
    # An empty suffix ends the first half of the sample where no zero would.
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    names, distinct = names_of(symbols[sample] << 42 | symbols[sample + 1] << 21 | symbols[sample + 2])
    order = suffix_order(names) if distinct < len(sample) else np.argsort(names)
    rank = np.zeros(n + 4, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)

    sampled = sample[order]
    sampled = sampled[sampled < n]
    one_ahead = lambda at: symbols[at] << 21 | rank[at + 1]
    two_ahead = lambda at: symbols[at] << 42 | symbols[at + 1] << 21 | rank[at + 2]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(one_ahead(rest))]
    # How many suffixes of each half of the sample come before each of the rest.
    ahead = np.searchsorted(one_ahead(sampled[sampled % 3 == 1]), one_ahead(rest))
    ahead += np.searchsorted(two_ahead(sampled[sampled % 3 == 2]), two_ahead(rest))
    merged = np.full(n, -1, np.int64)
    merged[np.arange(len(rest)) + ahead] = rest
    merged[merged < 0] = sampled
    return merged
