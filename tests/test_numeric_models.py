import pickle

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from carelens.operators import arima
from carelens.operators.models import cached_blocks, sized
from carelens.operators.network import fit_tanh_network, fit_tanh_networks, gradients, init_weights


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(20, 3)), rng.integers(0, 2, 20).astype(float)
    ws = init_weights(3, (4,), seed=2)
    g, loss = gradients(x, y, ws)
    eps = 1e-6
    for li, w in enumerate(ws):
        for idx in np.ndindex(w.shape):
            bumped = [a.copy() for a in ws]
            bumped[li][idx] += eps
            _, l2 = gradients(x, y, bumped)
            assert g[li][idx] == pytest.approx((l2 - loss) / eps, rel=1e-3, abs=1e-5)


def test_network_learns_xor(spark):
    # The four XOR rows, repeated.
    rows = [(Vectors.dense([a, b]), float(a != b)) for a in (0.0, 1.0) for b in (0.0, 1.0)] * 10
    df = spark.createDataFrame(rows, ["features", "y"])
    weights, history = fit_tanh_network(df, "features", "y", (4,), epochs=300, rate=0.5, momentum=0.1, seed=3)
    assert history[-1] < 0.5 * history[0]


def test_networks_trained_together_equal_those_trained_alone(spark):
    df, _, _ = two_rings(spark, 60)
    blocks, n = cached_blocks(df, "features", "label", rows_per_block=11)
    configs = [(3, 0.5, 0.1, 7, 1), (5, 0.2, 0.9, 3, 2), (4, 0.9, 0.0, 5, 3)]
    together = fit_tanh_networks(blocks, n, 2, configs)
    for weights, (hidden, rate, momentum, epochs, seed) in zip(together, configs):
        alone, _ = fit_tanh_network(df, "features", "label", (hidden,), epochs, rate, momentum, seed)
        assert all(np.allclose(a, b) for a, b in zip(weights, alone))


def two_rings(spark, n=600):
    """Made-up points labelled by whether they lie within a circle; no line separates them."""
    x = np.random.default_rng(9).normal(size=(n, 2))
    y = ((x ** 2).sum(1) < 1.4).astype(float)
    return spark.createDataFrame([(Vectors.dense(r), float(t)) for r, t in zip(x, y)], ["features", "label"]).repartition(3), x, y


def seasonal_series(noise, ar=0.0, ma=0.0):
    """Made-up weekly values whose yearly differences follow an ARMA(1, 1) process."""
    w = np.zeros(len(noise))
    for t in range(1, len(noise)):
        w[t] = ar * w[t - 1] + noise[t] + ma * noise[t - 1]
    y = [10.0 + i % 7 for i in range(52)]
    for v in w:
        y.append(y[-52] + v)
    return y


def test_arima_recovers_planted_models(spark):
    rng = np.random.default_rng(6)
    lines = {1: seasonal_series(rng.normal(size=600), ar=0.7), 2: seasonal_series(rng.normal(size=600), ma=0.6),
             3: seasonal_series(np.zeros(60)), 4: [1.0] * 30, 5: [1.0] * 52 + [3.0]}
    weeks = [(2010 + i // 52) * 100 + i % 52 + 1 for i in range(800)]
    rows = [(k, weeks[i], float(v)) for k, y in lines.items() for i, v in enumerate(y)]
    series = spark.createDataFrame(rows, "k int, wm_week int, qty double")
    models = arima.select_arima(series, ["k"]).cache()
    found = {r.k: r for r in models.collect()}
    assert found[1].p >= 1 and found[1].sigma2 == pytest.approx(1, abs=0.15)
    assert found[2].q >= 1 or found[2].p >= 2
    assert found[2].sigma2 == pytest.approx(1, abs=0.15)
    assert (found[3].p, found[3].q, found[3].drift, found[3].sigma2) == (0, 0, False, 0.0)
    assert [found[k].status for k in range(1, 6)] == ["ok", "ok", "ok", "too_short", "ok"]

    out = arima.forecast_arima(models, ["k"]).collect()
    for k, y in lines.items():
        past = sorted((r for r in out if r.k == k and r.actual is not None), key=lambda r: r.wm_week)
        future = sorted((r for r in out if r.k == k and r.actual is None), key=lambda r: r.wm_week)
        assert [r.actual for r in past] == y and all(r.forecast is None for r in past[:52])
        assert all(r.forecast is not None for r in past[52:])
        assert [r.wm_week for r in future] == ([] if k == 4 else weeks[len(y):len(y) + 52])
        widths = [r.upper_95 - r.lower_95 for r in future]
        assert all(a <= b + 1e-9 for a, b in zip(widths, widths[1:]))
    flat = sorted((r for r in out if r.k == 3 and r.actual is None), key=lambda r: r.wm_week)
    assert [r.forecast for r in flat] == lines[3][-52:]


def test_arma_fit_and_projection_match_plain_recursions():
    rng = np.random.default_rng(8)
    noise = rng.normal(size=3000)
    w = np.zeros(3000)
    for t in range(1, 3000):
        w[t] = 0.5 * w[t - 1] + noise[t] + 0.4 * noise[t - 1]
    ar, ma, mean, sigma2, used = arima.fit_arma(w + 2, 1, 1, True)
    assert ar[0] == pytest.approx(0.5, abs=0.08) and ma[0] == pytest.approx(0.4, abs=0.08)
    assert mean == pytest.approx(2, abs=0.2) and sigma2 == pytest.approx(1, abs=0.1) and used == 2997
    e, ahead, growth = arima.project(w, ar, ma, 0.0, 3)
    for t in range(4, 200):
        assert e[t] == pytest.approx(w[t] - ar[0] * w[t - 1] - ma[0] * e[t - 1])
    first = ar[0] * w[-1] + ma[0] * e[-1]
    assert ahead == pytest.approx([first, ar[0] * first, ar[0] ** 2 * first])
    shocks = [1, ar[0] + ma[0], ar[0] * (ar[0] + ma[0])]
    assert growth == pytest.approx(np.sqrt(np.cumsum(np.square(shocks))))


def test_steps_before_sized_rows_keep_their_own_tasks(spark):
    def task(batches):
        from pyspark import TaskContext
        for batch in batches:
            yield batch.assign(task=TaskContext.get().partitionId())

    rows = sized(spark.range(0, 800, 1, 8).mapInPandas(task, "id long, task long"), 800)
    assert rows.rdd.getNumPartitions() == 1
    assert {r.task for r in rows.collect()} == set(range(8)) and rows.count() == 800


def test_arma_filters_follow_their_recurrences():
    rng = np.random.default_rng(5)
    for terms in (1, 2, 3) * 30:
        coefs = rng.normal(size=terms) * 0.7
        roots = np.abs(np.roots(np.append(1.0, -coefs)))
        assert arima.is_stable(coefs, 0.99) == (roots.max() < 0.99)
        if arima.is_stable(-coefs):
            undone = np.convolve(arima.inverse_filter(coefs, 130), np.append(1.0, coefs))[:130]
            assert np.allclose(undone, np.eye(1, 130)[0], atol=1e-9)


def test_cached_blocks_are_stored_compressed(spark):
    rows = [(Vectors.dense([float(i % 3 == j) for j in range(40)]), float(i % 2)) for i in range(500)]
    blocks, _ = cached_blocks(spark.createDataFrame(rows, ["features", "label"]).coalesce(1), "features", "label")
    block = blocks.first()
    stored = pickle.dumps(block)
    assert len(stored) < block[0].nbytes / 10
    assert all((a == b).all() for a, b in zip(pickle.loads(stored), block))
