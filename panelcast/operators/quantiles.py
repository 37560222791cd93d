"""Count quantiles of a negative-binomial (or Poisson) forecast, as an Arrow-batched pandas UDF.

The mean ``mu`` comes from the fitted model and the dispersion ``alpha`` from
the fit, so the variance is ``mu + alpha mu^2`` (Poisson when ``alpha`` is 0).
Quantiles are the smallest counts whose cumulative probability reaches each
level. The cumulative probability is an incomplete beta function, so the work for
a forecast hardly depends on the size of its counts.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value: it needs only NumPy
# and pandas there, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEVELS = (0.1, 0.5, 0.9)


# Dispersion times mean from which a distribution is no longer Poisson; below it the two differ by less than this.
POISSON = 1e-9


def _stirling_rest(z: np.ndarray) -> np.ndarray:
    """What Stirling's formula lacks to log-gamma; small numbers are first moved ten places up."""
    up, small = np.where(z < 10, z + 10.0, z), np.minimum(z, 10.0)
    rest = 1 / (12 * up) - 1 / (360 * up ** 3) + 1 / (1260 * up ** 5)
    down = sum(np.log(small + i) for i in range(10))
    main = lambda v: (v - 0.5) * np.log(v) - v
    return np.where(z < 10, rest + main(up) - down - main(small), rest)


def _beta_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """Continued fraction of the incomplete beta function at ``x = 1 - y``, by Lentz's method.

    ``ahead`` is ``a * y - b * x``, which the caller knows without cancellation.
    """
    base = lambda m: m + m * (b - m) * x / (a + 2 * m - 1) + (a + m) * (ahead + 1 + m * (1 + y)) / (a + 2 * m + 1)
    nonzero = lambda v: np.where(np.abs(v) < 1e-300, 1e-300, v)
    value = c = nonzero(a * (ahead + 1) / (a + 1))
    d, m, change = np.zeros_like(a), 0, np.zeros_like(a)
    while np.any(np.abs(change - 1) > 1e-13) and m < 10_000:
        m += 1
        top = (a + m - 1) / (a + 2 * m - 1) * ((a + b + m - 1) / (a + 2 * m - 1)) * m * (b - m) * x * x
        bottom = base(m)
        c, d = nonzero(bottom + top / c), 1 / nonzero(bottom + top * d)
        change = c * d
        value = value * change
    return 1 / value


def _cumulative(k: np.ndarray, mu: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Probability of at most ``k`` when the mean is ``mu`` and the variance ``mu + mu^2 / r``."""
    b = k + 1.0
    off = np.log1p((b - mu) / (r + mu))
    scale = np.exp(r * off + b * (np.log(mu / b) + off) + 0.5 * np.log(r / (r + b) * b / (2 * math.pi))
                   + _stirling_rest(r + b) - _stirling_rest(r) - _stirling_rest(b))
    # The fraction converges fast from the side on which k lies, and from below for any k where r is small.
    below = (b < mu) | (r < 100)
    x, y, ahead = r / (r + mu), mu / (r + mu), (mu - b) * (r / (r + mu))
    pick = lambda yes, no: np.where(below, yes, no)
    tail = scale * _beta_fraction(pick(r, b), pick(b, r), pick(x, y), pick(y, x), pick(ahead, -ahead))
    return pick(tail, 1 - tail)


def count_quantiles(mu: np.ndarray, alpha: np.ndarray, levels=LEVELS) -> np.ndarray:
    """Quantiles (rows x levels) of NB(mean ``mu``, dispersion ``alpha``); Poisson where ``alpha`` <= 0.

    All rows are searched at once, by bisection between the bounds that Cantelli's
    inequality sets for a quantile.
    """
    mu = np.maximum(np.nan_to_num(np.asarray(mu, dtype=np.float64), nan=0.0), 1e-12)[:, None]
    alpha = np.maximum(np.nan_to_num(np.asarray(alpha, dtype=np.float64), nan=0.0)[:, None], POISSON / np.maximum(mu, 1.0))
    level = np.array(levels, dtype=np.float64)[None, :]
    sd = np.sqrt(mu + alpha * mu * mu)
    low = np.maximum(-1.0, np.floor(mu - sd * np.sqrt((1 - level) / level)) - 1)
    high = np.ceil(mu + sd * np.sqrt(level / (1 - level)))
    mu, r, level = (np.broadcast_to(v, low.shape) for v in (mu, 1 / alpha, level))
    while (wide := high - low > 1).any():
        middle = np.floor((low[wide] + high[wide]) / 2)
        reached = _cumulative(middle, mu[wide], r[wide]) >= level[wide] - 1e-12
        high[wide] = np.where(reached, middle, high[wide])
        low[wide] = np.where(reached, low[wide], middle)
    return high


QUANTILE_STRUCT = T.StructType([T.StructField(f"q{int(round(lv * 100))}", T.DoubleType()) for lv in LEVELS])


@F.pandas_udf(QUANTILE_STRUCT)
def _quantiles_udf(mu: pd.Series, alpha: pd.Series) -> pd.DataFrame:
    q = count_quantiles(mu.to_numpy(), alpha.to_numpy())
    return pd.DataFrame(q, columns=[f.name for f in QUANTILE_STRUCT.fields])


def quantile_struct(mu: Column, alpha: Column) -> Column:
    """A struct ``q10, q50, q90`` of count quantiles for mean ``mu`` and dispersion ``alpha``."""
    return _quantiles_udf(mu, alpha)
