"""Hand-computed indicator cases and series shapes."""

import math
import random

import numpy as np
import pytest

from frames import bars
from tickerlake.operators.ema import ema_indicators


def approx(a, b, tol=1e-4):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def literal_ema(prices, span, mult=10):
    r = 1 - 2 / (span + 1)
    out = []
    for t in range(len(prices)):
        w = min(t + 1, mult * span)
        window = prices[t - w + 1 : t + 1][::-1]
        if all(p is None for p in window):
            out.append(None)
            continue
        weights = r ** np.arange(w)
        q = np.array([0.0 if p is None else p for p in window])
        out.append(float((weights * q).sum() / weights.sum()))
    return out


def test_ema_equals_literal_sum_across_blocks(spark):
    rng = random.Random(7)
    prices, p = [], 50.0
    for i in range(4500):
        p = max(1.0, p * (1 + rng.gauss(0, 0.02)))
        prices.append(None if i % 997 == 5 else round(p, 4))
    df = bars(spark, "LONG", [x if x is not None else 1.0 for x in prices], adj=prices)
    got = ema_indicators(df).orderBy("date").collect()
    for span in (12, 26, 50, 200):
        want = literal_ema(prices, span)
        for t in (0, 1, 119, 120, 1999, 2000, 2001, 3589, 3590, 3591, 3999, 4000, 4001, 4499):
            assert approx(got[t][f"ema_{span}"], want[t], 1e-9), (span, t, got[t][f"ema_{span}"], want[t])
