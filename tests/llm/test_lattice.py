"""Word probabilities over all segmentations, against a plain recursion over the pieces."""

import time

import numpy as np
import pytest

from shelfwise.llm import lattice_lm
from shelfwise.llm.lattice_lm import PieceModel, _joined

PIECES = [bytes([b]) for b in b" abc"] + [b" a", b"ab", b"abc", b" abc", b"bca", b"abcabcabcabcabcabc", b"cc" * 20]


def by_hand(pieces: dict[bytes, float], word: bytes) -> tuple[float, dict[bytes, float]]:
    """The word's probability, and how often each piece is used on average."""
    before, after = [1.0] + [0.0] * len(word), [0.0] * len(word) + [1.0]
    for end in range(1, len(word) + 1):
        before[end] = sum(before[end - len(p)] * q for p, q in pieces.items() if word[:end].endswith(p))
    for at in reversed(range(len(word))):
        after[at] = sum(q * after[at + len(p)] for p, q in pieces.items() if word.startswith(p, at))
    uses = {p: sum(before[at] * q * after[at + len(p)] for at in range(len(word)) if word.startswith(p, at)) / before[-1] for p, q in pieces.items()}
    return before[-1], uses


@pytest.mark.parametrize("long_word", [2048, 30])
def test_all_segmentations_count(monkeypatch, long_word):
    monkeypatch.setattr(lattice_lm, "LONG_WORD", long_word)
    monkeypatch.setattr(lattice_lm, "CELLS", 600)
    rng = np.random.default_rng(2)
    share = rng.dirichlet(np.ones(len(PIECES)))
    words = [b" " + bytes(rng.choice(list(b"abc"), n).tolist()) for n in (0, 1, 2, 3, 5, 8, 13, 40, 41, 90)] + [b" " + b"abc" * 12, b" " + b"c" * 70, b" a"]
    times = rng.integers(1, 5, len(words)).astype(float)
    total, expected = PieceModel(PIECES, np.log(share)).word_scores(*_joined(words), lambda log_p, at: times[at])
    right = [by_hand(dict(zip(PIECES, share)), word) for word in words]
    assert np.allclose(total, np.log([p for p, _ in right]))
    assert np.allclose(expected, [sum(n * uses[piece] for n, (_, uses) in zip(times, right)) for piece in PIECES])


def test_a_very_long_word_takes_little_time():
    model, word = PieceModel(PIECES, np.log(np.full(len(PIECES), 1 / len(PIECES)))), b" " + b"abc" * 60_000
    start = time.monotonic()
    total, expected = model.word_scores(*_joined([word]), lambda log_p, at: np.ones(1))
    assert np.isfinite(total).all() and np.isclose(expected @ [len(piece) for piece in PIECES], len(word))
    assert time.monotonic() - start < 30
