"""Seasonal ARIMA(p,0,q)(0,1,0) models of many weekly series.

Every candidate order of every series is a row of its own, so the fits spread
over all tasks. Choosing the best candidate, the history and the future weeks
are DataFrame steps; Python only fits one candidate to one series.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.operators.forecast import Z80, Z95, next_week_label

PERIOD = 52
MAX_ORDER = 3


def inverse_filter(ma: np.ndarray, n: int) -> np.ndarray:
    """Weights of the current and earlier values that undo a moving average of up to three terms.

    The first few follow from each other one by one. Then the last three known ones
    give as many further ones as are known already.
    """
    a, b, c = (*map(float, ma), 0.0, 0.0, 0.0)[:MAX_ORDER]
    first = [0.0, 0.0, 1.0]
    for _ in range(min(n, 16) - 1):
        first.append(-a * first[-1] - b * first[-2] - c * first[-3])
    out = np.array(first)
    while len(out) < n + 2:
        z, y, x = out[-3:].tolist()
        out = np.concatenate([out, (-a * x - b * y - c * z) * out[2:] - (b * x + c * y) * out[1:-1] - c * x * out[:-2]])
    return out[2:n + 2]


def one_step_errors(x: np.ndarray, ar: np.ndarray, undo: np.ndarray | None, start: int) -> np.ndarray:
    """Errors of predicting each value of ``x`` from ``start`` on; errors before that count as zero.

    ``undo`` has the weights that undo the moving average, if there is one.
    """
    rest = x[start:]
    for i, c in enumerate(ar):
        rest = rest - c * x[start - 1 - i:len(x) - 1 - i]
    return rest if undo is None else np.convolve(undo, rest)[:len(rest)]


def is_stable(coefs: np.ndarray, rate: float = 0.9999) -> bool:
    """Whether ``x[t] = sum(coefs[i] * x[t - 1 - i])`` dies out, in the long run by ``rate`` or faster a step."""
    left = [float(c) / rate ** (i + 1) for i, c in enumerate(coefs)]
    # The values die out if every partial autocorrelation lies between -1 and 1.
    while left:
        last = left.pop()
        if not abs(last) < 1:
            return False
        left = [(c + last * d) / (1 - last * last) for c, d in zip(left, reversed(left))]
    return True


def fit_arma(w: np.ndarray, p: int, q: int, drift: bool, steps: int = 20) -> tuple | None:
    """(ar, ma, mean, error variance, errors used) of the least-squares fit.

    Gauss-Newton steps are halved until the errors shrink and the model is
    stationary and invertible. There is no fit for too few values, or when the
    best one is all but non-stationary or non-invertible. All orders predict the same values, so their
    likelihoods compare.
    """
    start = MAX_ORDER if len(w) > MAX_ORDER + 2 else 0
    if len(w) - start <= (p + q + drift + 2 if p + q + drift else 0):
        return None

    def errors(par: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
        undo = inverse_filter(par[p:p + q], len(w) - start) if q else None
        return one_step_errors(w - par[-1], par[:p], undo, start), undo

    par = np.append(np.zeros(p + q), w.mean() if drift else 0.0)
    e, undo = errors(par)
    for _ in range(steps if p + q + drift else 0):
        x, n = w - par[-1], len(e)
        past = [x[start - 1 - i:len(x) - 1 - i] for i in range(p)] + [np.append(np.zeros(j + 1), e)[:n] for j in range(q)]
        slopes = np.column_stack(past + ([np.full(n, 1 - par[:p].sum())] if drift else []))
        if q:
            slopes = np.column_stack([np.convolve(undo, s)[:n] for s in slopes.T])
        move = np.linalg.lstsq(slopes, e, rcond=None)[0]
        move = move if drift else np.append(move, 0.0)
        for _ in range(12):
            if is_stable(par[:p] + move[:p]) and is_stable(-par[p:p + q] - move[p:p + q]):
                new, new_undo = errors(par + move)
                if new @ new < e @ e:
                    break
            move = move / 2
        else:
            break
        gain = e @ e - new @ new
        par, e, undo = par + move, new, new_undo
        if gain <= 1e-8 * (e @ e):
            break
    if not (is_stable(par[:p], 0.99) and is_stable(-par[p:p + q], 0.99)):
        return None
    return par[:p], par[p:p + q], float(par[-1]), float(e @ e / len(e)), len(e)


FIT = "ar array<double>, ma array<double>, mean double, sigma2 double, used int"
PROJECTION = "errors array<double>, ahead array<double>, growth array<double>"


def _fit(w: pd.Series, p: pd.Series, q: pd.Series, drift: pd.Series) -> pd.DataFrame:
    fits = [fit_arma(np.asarray(v, dtype=float), *order) or (None,) * 5 for v, *order in zip(w, p, q, drift)]
    return pd.DataFrame(fits, columns=["ar", "ma", "mean", "sigma2", "used"]).astype({"used": "Int32"})


def project(w: np.ndarray, ar: np.ndarray, ma: np.ndarray, mean: float, horizon: int = PERIOD) -> tuple:
    """One-step errors of the known values, and the means and error growth of the next ``horizon`` ones."""
    start = MAX_ORDER if len(w) > MAX_ORDER + 2 else 0
    x = w - mean
    e = np.concatenate([x[:start], one_step_errors(x, ar, inverse_filter(ma, len(x) - start) if len(ma) else None, start)])
    known, shock = list(x), [0.0] * len(ar) + [1.0]
    late = np.concatenate([np.zeros(MAX_ORDER), e[start:], np.zeros(horizon)])
    for h in range(horizon):
        at = MAX_ORDER + len(e) - start + h
        known.append(sum(c * known[-1 - i] for i, c in enumerate(ar)) + sum(c * late[at - 1 - j] for j, c in enumerate(ma)))
        shock.append(sum(c * shock[-1 - i] for i, c in enumerate(ar)) + (ma[h] if h < len(ma) else 0.0))
    growth = np.sqrt(np.cumsum(np.square(shock[len(ar):len(ar) + horizon])))
    return e, np.array(known[len(x):]) + mean, growth


def _project(w: pd.Series, ar: pd.Series, ma: pd.Series, mean: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([project(np.asarray(v, dtype=float), a, m, mu) for v, a, m, mu in zip(w, ar, ma, mean)],
                        columns=["errors", "ahead", "growth"])


def select_arima(series: DataFrame, keys: Sequence[str], week: str = "wm_week", value: str = "qty") -> DataFrame:
    """The model with the lowest AIC for each series, among orders up to 3 with and without drift.

    Besides the model a row holds the series itself: ``weeks``, the values
    ``y`` and their yearly differences ``w``. Series of up to 52 weeks have no
    differences and get the status ``too_short``.

    Fitting is bound by Python, not by bytes, so the series are dealt out to
    all shuffle partitions instead of the few that their size would ask for.
    """
    n_parts = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = series.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(week, value))).alias("line")).select(
        *keys, F.col(f"line.{week}").alias("weeks"), F.col(f"line.{value}").cast("array<double>").alias("y"))
    n_diff = F.greatest(F.size("y") - PERIOD, F.lit(0))
    lines = lines.withColumn("w", F.zip_with(F.slice("y", PERIOD + 1, n_diff), F.slice("y", 1, n_diff), lambda a, b: a - b))
    orders = F.sequence(F.lit(0), F.lit(MAX_ORDER))
    tried = (lines.repartition(n_parts).withColumn("p", F.explode(orders)).withColumn("q", F.explode(orders))
             .withColumn("drift", F.explode(F.array(F.lit(False), F.lit(True))))
             .withColumn("fit", F.pandas_udf(_fit, FIT)("w", "p", "q", "drift")))
    n_free = F.col("p") + F.col("q") + F.col("drift").cast("int") + 1
    aic = F.col("fit.used") * (F.log(2 * np.pi * F.greatest("fit.sigma2", F.lit(1e-300))) + 1) + 2 * n_free
    best = tried.withColumn("aic", aic).groupBy(*keys).agg(
        F.first("weeks").alias("weeks"), F.first("y").alias("y"), F.first("w").alias("w"),
        F.min(F.struct(F.coalesce("aic", F.lit(np.inf)).alias("rank"), "p", "q", "drift", "aic", "fit")).alias("m"))
    return best.select(*keys, "weeks", "y", "w", F.size("y").alias("n"), "m.p", "m.q", "m.drift", "m.aic", "m.fit.sigma2",
                       "m.fit.ar", "m.fit.ma", "m.fit.mean", F.when(F.col("m.aic").isNull(), "too_short").otherwise("ok").alias("status"))


def forecast_arima(models: DataFrame, keys: Sequence[str], week: str = "wm_week") -> DataFrame:
    """History with fitted values and the next 52 weeks with 80% and 95% bounds, from ``select_arima``.

    The first 52 weeks have no fitted value; series that are too short have no future rows.
    """
    run = models.where("status = 'ok'").withColumn("r", F.pandas_udf(_project, PROJECTION)("w", "ar", "ma", "mean"))
    kept = [*keys, "p", "q", "status"]
    null = F.lit(None).cast("double")
    bounds = ["lower_80", "upper_80", "lower_95", "upper_95"]
    # Positions before the first error give a NULL error and so a NULL fitted value.
    past = run.select(*keys, "p", "q", "status", "weeks", "y", F.concat(F.array_repeat(null, PERIOD), F.col("r.errors")).alias("e")).union(
        models.where("status <> 'ok'").select(*keys, "p", "q", "status", "weeks", "y", F.transform("y", lambda _: null)))
    history = past.select(*kept, F.inline(F.arrays_zip("weeks", "y", "e"))).select(
        *kept, F.col("weeks").alias(week), (F.col("y") - F.col("e")).alias("forecast"),
        *[null.alias(b) for b in bounds], F.col("y").alias("actual"))
    steps = run.select(*kept, "sigma2", F.element_at("weeks", -1).alias("last"), F.inline(F.arrays_zip(
        F.sequence(F.lit(1), F.lit(PERIOD)).alias("h"), F.slice("y", -PERIOD, PERIOD).alias("year_before"),
        F.col("r.ahead").alias("ahead"), F.col("r.growth").alias("growth"))))
    middle, spread = F.col("year_before") + F.col("ahead"), F.sqrt("sigma2") * F.col("growth")
    future = steps.select(*kept, next_week_label(F.col("last"), F.col("h")).alias(week), middle.alias("forecast"),
                          *[(middle + z * spread).alias(b) for z, b in zip((-Z80, Z80, -Z95, Z95), bounds)], null.alias("actual"))
    return history.unionByName(future)
