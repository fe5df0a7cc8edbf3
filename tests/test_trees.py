"""Tree attributions: a hand-built tree and brute-force Shapley enumeration."""

import numpy as np
import pytest

from tenure.operators.trees import (
    Ensemble, Tree, attributions, base_value, brute_force_shapley, conditional_expectation, prefix_log_odds,
)


def small_tree():
    # root: a <= 0.5 -> leaf -1 (cover 50); else b <= 0.5 -> leaf 0 (25) / leaf 2 (25); feature 2 unused
    return Tree(
        left=np.array([1, -1, 3, -1, -1]), right=np.array([2, -1, 4, -1, -1]),
        feature=np.array([0, -1, 1, -1, -1]), threshold=np.array([0.5, 0, 0.5, 0, 0]),
        categories=[None] * 5, value=np.array([0.0, -1.0, 1.0, 0.0, 2.0]),
        cover=np.array([100.0, 50.0, 50.0, 25.0, 25.0]),
    )


@pytest.mark.parametrize("a,b,out,pa,pb", [
    (0, 0, -1, -0.75, -0.25),
    (0, 1, -1, -1.25, 0.25),
    (1, 0, 0, 0.75, -0.75),
    (1, 1, 2, 1.25, 0.75),
])
def test_hand_built_tree(a, b, out, pa, pb):
    ens = Ensemble(trees=[small_tree()], weights=np.array([1.0]), margin_scale=1.0)
    x = np.array([a, b, 7.0])
    phi = attributions(ens, x)
    assert phi == pytest.approx([pa, pb, 0.0])
    assert base_value(ens) == pytest.approx(0.0)
    assert base_value(ens) + phi.sum() == pytest.approx(out)


def random_tree(rng, depth, m):
    left, right, feat, thr, val, cov = [], [], [], [], [], []

    def grow(d, n):
        i = len(left)
        left.append(-1); right.append(-1); feat.append(-1); thr.append(0.0)
        val.append(float(rng.normal())); cov.append(float(n))
        if d < depth and n > 2:
            f = int(rng.integers(m))
            t = float(rng.uniform(-1, 1))
            nl = int(rng.integers(1, n))
            feat[i], thr[i] = f, t
            left[i] = grow(d + 1, nl)
            right[i] = grow(d + 1, n - nl)
        return i

    grow(0, 200)
    return Tree(np.array(left), np.array(right), np.array(feat), np.array(thr), [None] * len(left),
                np.array(val), np.array(cov))


@pytest.mark.parametrize("seed", range(5))
def test_matches_brute_force_and_adds_up(seed):
    rng = np.random.default_rng(seed)
    m = 4
    trees = [random_tree(rng, 4, m) for _ in range(3)]
    ens = Ensemble(trees=trees, weights=np.array([1.0, 0.5, 0.5]), margin_scale=2.0)
    x = rng.uniform(-1, 1, size=m)

    def v(subset):
        return 2.0 * sum(w * conditional_expectation(t, x, subset) for w, t in zip(ens.weights, trees))

    phi = attributions(ens, x)
    assert phi == pytest.approx(brute_force_shapley(v, m), abs=1e-9)
    total = prefix_log_odds(ens, x[None, :], [3])[0, 0]
    assert base_value(ens) + phi.sum() == pytest.approx(total, abs=1e-9)


def test_many_rows_equal_one_by_one():
    rng = np.random.default_rng(9)
    ens = Ensemble(trees=[random_tree(rng, 5, 3)], weights=np.array([1.0]), margin_scale=2.0)
    X = rng.uniform(-1, 1, size=(20, 3))
    assert attributions(ens, X) == pytest.approx(np.stack([attributions(ens, x) for x in X]))
