"""The quality model's training: sums over all texts, and the minimum of the non-negative risk."""

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm.quality import FEATURES, STEEPNESS, Moments, fit_nonnegative_risk, text_features, text_moments


def with_one(rows):
    return np.c_[rows, np.ones(len(rows))]


def test_moments_cover_every_text(spark):
    texts = [None, "", "One word.", "x" * 5000, "Größe ☃ 12\n"] * 30
    trusted = [k % 7 == 0 for k in range(len(texts))]
    frame = spark.createDataFrame(list(zip(texts, trusted)), "text string, trusted boolean").repartition(9)
    rows = with_one(text_features(pa.array(texts, pa.string())).astype(float))
    for found, own in zip(text_moments(frame), (rows[trusted], rows)):
        assert found.count == len(own) and found.products.shape == (FEATURES + 1, FEATURES + 1)
        assert np.allclose(found.products, own.T @ own)
    assert [part.count for part in text_moments(frame.limit(0))] == [0, 0]


@pytest.mark.parametrize("prior, bad_risk", [(0.3, 1), (0.4, 0), (0.95, -1)])
def test_no_other_weights_have_a_lower_risk(prior, bad_risk):
    rng = np.random.default_rng(5)
    positive = rng.normal(1, 0.4, (30, 6))
    unlabelled = np.concatenate([rng.normal(1, 0.4, (120, 6)), rng.normal(-1, 0.4, (280, 6))])
    moments = [Moments(with_one(rows).T @ with_one(rows)) for rows in (positive, unlabelled)]
    model = fit_nonnegative_risk(*moments, prior, decay=0.01)
    good, mixed = (with_one((rows - model.mean) / model.scale) for rows in (positive, unlabelled))

    def parts(weights):
        on_good, on_mixed = good @ weights, mixed @ weights
        return prior * np.square(on_good - 1).mean(), np.square(on_mixed + 1).mean() - prior * np.square(on_good + 1).mean()

    def risk(weights):
        called_good, called_bad = parts(weights)
        return called_good + max(0.0, called_bad) + 0.01 * weights @ weights

    best = np.append(model.weights, model.bias) / STEEPNESS
    assert np.sign(np.round(parts(best)[1], 6)) == bad_risk
    assert all(risk(best + rng.normal(0, size, 7)) >= risk(best) - 1e-9 for size in (1e-4, 1e-2, 0.3) for _ in range(500))
