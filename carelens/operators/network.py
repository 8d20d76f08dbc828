"""A tanh network trained by full-batch gradient descent with momentum.

Only the input layer has a bias; hidden and output units are tanh; the loss
is half the squared error. Every epoch is one distributed pass: the current
weights are broadcast, each task sums the gradient of its rows with NumPy,
and the driver combines the partial sums and applies
``w += rate * change + momentum * previous_change`` with ``change`` the mean
descent direction. The training rows stay cached on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.operators.models import cached_blocks, sum_blocks


def init_weights(n_in: int, hidden: Sequence[int], seed: int = 0) -> list[np.ndarray]:
    """Input weights (with a bias row) uniform on +-0.2, later layers on +-2."""
    rng = np.random.default_rng(seed)
    sizes = [n_in + 1, *hidden, 1]
    out = []
    for i in range(len(sizes) - 1):
        bound = 0.2 if i == 0 else 2.0
        out.append(rng.uniform(-bound, bound, size=(sizes[i], sizes[i + 1])))
    return out


def forward(x: np.ndarray, weights: list[np.ndarray]) -> list[np.ndarray]:
    acts = [np.hstack([x, np.ones((len(x), 1))])]
    for w in weights:
        acts.append(np.tanh(acts[-1] @ w))
    return acts


def gradients(x: np.ndarray, y: np.ndarray, weights: list[np.ndarray]) -> tuple[list[np.ndarray], float]:
    """Summed gradient of half the squared error over the rows, and the summed loss."""
    acts = forward(x, weights)
    err = acts[-1][:, 0] - y
    delta = (err * (1 - acts[-1][:, 0] ** 2))[:, None]
    grads = [None] * len(weights)
    for i in range(len(weights) - 1, -1, -1):
        grads[i] = acts[i].T @ delta
        if i:
            delta = (delta @ weights[i].T) * (1 - acts[i] ** 2)
    return grads, float(0.5 * (err ** 2).sum())


def fit_tanh_network(train: DataFrame, features: str, label: str, hidden: Sequence[int] = (5,),
                     epochs: int = 1000, rate: float = 0.5, momentum: float = 0.1, seed: int = 0,
                     goal: float | None = None) -> tuple[list[np.ndarray], list[float]]:
    """Trained weights and the mean loss of each epoch (stopping early at ``goal``)."""
    blocks, n = cached_blocks(train, features, label)
    dim = len(blocks.first()[0][0]) if n else 0
    weights = init_weights(dim, hidden, seed)
    prev = [np.zeros_like(w) for w in weights]
    history = []
    sc = train.sparkSession.sparkContext
    for _ in range(epochs):
        bw = sc.broadcast(weights)

        def block_grad(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            g, loss = gradients(x, y, bw.value)
            return np.concatenate([t.ravel() for t in g] + [np.array([loss])])

        zero = np.zeros(sum(w.size for w in weights) + 1)
        flat = sum_blocks(blocks, block_grad, zero) / max(n, 1)
        bw.unpersist()
        pos = 0
        change = []
        for w in weights:
            size = w.size
            change.append(-flat[pos:pos + size].reshape(w.shape))
            pos += size
        history.append(float(flat[-1]))
        weights = [w + rate * c + momentum * p for w, c, p in zip(weights, change, prev)]
        prev = change
        if goal is not None and history[-1] <= goal:
            break
    blocks.unpersist()
    return weights, history


def network_output(df: DataFrame, features: str, weights: list[np.ndarray], out: str = "output") -> DataFrame:
    """Adds the network output for every row (Arrow batches, weights broadcast)."""
    from pyspark.ml.linalg import VectorUDT
    from pyspark.sql import types as T
    bw = df.sparkSession.sparkContext.broadcast(weights)
    plain = [f.name for f in df.schema.fields if not isinstance(f.dataType, VectorUDT)]
    arr = df.select(*plain, vector_to_array(F.col(features)).alias("_x"))
    schema = T.StructType(arr.schema.fields + [T.StructField(out, T.DoubleType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf) == 0:
                yield pdf.assign(**{out: []})
                continue
            x = np.stack([np.asarray(v, dtype=np.float64) for v in pdf["_x"]])
            yield pdf.assign(**{out: forward(x, bw.value)[-1][:, 0]})

    return arr.mapInPandas(run, schema).drop("_x")


def fit_tanh_networks(blocks, n: int, dim: int, configs: list[tuple]) -> list[list[np.ndarray]]:
    """Trains several networks of one hidden layer at once over the same cached blocks.

    ``configs`` holds (hidden units, rate, momentum, epochs, seed) per
    network. The hidden units of all networks stand side by side in one
    matrix, so an epoch is one tree aggregation with a few large products; a
    network leaves it after its own epochs.
    """
    begun = [init_weights(dim, (int(h),), int(s)) for h, _, _, _, s in configs]
    units = np.array([int(c[0]) for c in configs], dtype=int)
    rate, momentum, epochs = (np.repeat([float(c[i]) for c in configs], units) for i in (1, 2, 3))
    # One column per hidden unit: its input weights, its bias and, last, its output weight.
    weights = np.vstack([np.hstack([w[0] for w in begun]), np.hstack([w[1][:, 0] for w in begun])]) if configs else np.zeros((dim + 2, 0))
    last = np.zeros_like(weights)
    for epoch in range(int(epochs.max(initial=0))):
        on = epochs > epoch
        sizes = units[[int(c[3]) > epoch for c in configs]]
        sent = blocks.context.broadcast(weights[:, on])

        def block_grad(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            w = sent.value
            rows = np.hstack([x, np.ones((len(x), 1))])
            hidden = np.tanh(rows @ w[:-1])
            out = np.tanh(np.add.reduceat(hidden * w[-1], np.cumsum(sizes) - sizes, axis=1))
            delta = np.repeat((out - y[:, None]) * (1 - out ** 2), sizes, axis=1)
            return np.vstack([rows.T @ (delta * w[-1] * (1 - hidden ** 2)), (hidden * delta).sum(0)])

        change = -sum_blocks(blocks, block_grad, np.zeros((dim + 2, int(on.sum())))) / max(n, 1)
        sent.unpersist()
        weights[:, on] += rate[on] * change + momentum[on] * last[:, on]
        last[:, on] = change
    return [[part[:-1], part[-1][:, None]] for part in np.split(weights, np.cumsum(units)[:-1], axis=1)] if configs else []


def network_accuracy(blocks, weights: list[list[np.ndarray]]) -> np.ndarray:
    """Share of rows whose thresholded output (> 0.5) equals the label, per network."""
    bw = blocks.context.broadcast(weights)

    def count(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        out = [((forward(x, ws)[-1][:, 0] > 0.5).astype(float) == y).sum() for ws in bw.value]
        return np.array(out + [len(y)], dtype=float)

    totals = sum_blocks(blocks, count, np.zeros(len(weights) + 1))
    bw.unpersist()
    return totals[:-1] / max(totals[-1], 1)
