"""Exponentially weighted moving average over long per-meter series.

The adjusted EWMA at row ``i`` is ``sum r^j x[i-j] / sum r^j`` over earlier rows with a value,
``r = 1 - 2 / (span + 1)``; a missing value adds no weight but still ages older ones.
Each time chunk is computed from its own rows in one pandas call. What earlier chunks add is
their mean with a weight that shrinks with every row since, so one small state per chunk is
carried on, and the result is exact whatever lies between two values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlytics.functions.columns import clean
from meterlytics.functions.shipping import send_with_tasks
from meterlytics.operators.distributions import value_order
from meterlytics.operators.sequence import CHUNK, COUNT, RANK, TARGET_CHUNK_ROWS, chunked

BLOCK = 256


def ewma_weights(x: np.ndarray, valid: np.ndarray, r: float) -> tuple[np.ndarray, np.ndarray]:
    """Running ``S_i = x_i + r S_{i-1}`` and ``W_i = v_i + r W_{i-1}`` from zero, exactly.

    Computed in blocks: inside a block the recurrence is a cumulative sum of ``x r^-k``
    rescaled by ``r^k``, and ``r^-k`` stays finite for ``k < BLOCK``.
    """
    n = len(x)
    s_out = np.empty(n)
    w_out = np.empty(n)
    s_prev = 0.0
    w_prev = 0.0
    xv = np.where(valid, x, 0.0)
    vv = valid.astype(float)
    for start in range(0, n, BLOCK):
        xb = xv[start:start + BLOCK]
        vb = vv[start:start + BLOCK]
        k = np.arange(len(xb), dtype=float)
        up = np.power(r, -k)
        down = np.power(r, k)
        carry = np.power(r, k + 1.0)
        s_out[start:start + len(xb)] = down * np.cumsum(xb * up) + s_prev * carry
        w_out[start:start + len(xb)] = down * np.cumsum(vb * up) + w_prev * carry
        s_prev = s_out[start + len(xb) - 1]
        w_prev = w_out[start + len(xb) - 1]
    return s_out, w_out


def ewma(readings: DataFrame, measure: str = "PSYS", span: float = 20.0, target_rows: int = TARGET_CHUNK_ROWS) -> DataFrame:
    """Adjusted EWMA per meter in time order (ties by value, NULL first); NULL until the
    meter's first value."""
    if span < 1:
        raise ValueError("span must be at least 1")
    r = 1.0 - 2.0 / (span + 1.0)
    base = readings.select("meter_id", "ts", clean(measure).alias("x"))
    rows = chunked(base, ["meter_id"], value_order("x"), target_rows=target_rows).select("meter_id", CHUNK, RANK, COUNT, "ts", "x")
    state = "_mean double, _weight double, _last long"

    def per_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        """Mean of the chunk's own values up to each row, with the weight at the last of them."""
        chunk = chunk.sort_values(RANK)
        x = chunk["x"].to_numpy(dtype=float, na_value=np.nan)
        valid = ~np.isnan(x)
        s, w = ewma_weights(x, valid, r) if r > 0 else (np.where(valid, x, 0.0), valid.astype(float))
        last = np.maximum.accumulate(np.where(valid, np.arange(len(x)), -1))
        with np.errstate(invalid="ignore", divide="ignore"):
            mean = np.where(last >= 0, (s / w)[last], np.nan)
        return chunk.assign(_mean=mean, _weight=np.where(last >= 0, w[last], 0.0), _last=last + 1)

    def carry(chunks: pd.DataFrame) -> pd.DataFrame:
        """The state before each chunk of a meter; one row per chunk."""
        chunks = chunks.sort_values(CHUNK)
        mean, weight, found = np.nan, 0.0, []
        for own, w, last, n in zip(chunks["_mean"], chunks["_weight"], chunks["_last"], chunks[COUNT], strict=True):
            found.append((mean, weight))
            if last > 0:
                before = weight * r**last
                mean = own if before == 0 else (own * w + mean * before) / (w + before)
                weight = w + before
                weight *= r ** (n - last)
            else:
                weight *= r**n
        return pd.DataFrame({"meter_id": chunks["meter_id"], "_of": chunks[CHUNK], "_before": [m for m, _ in found], "_left": [w for _, w in found]})

    own = rows.groupBy("meter_id", CHUNK).applyInPandas(per_chunk, f"meter_id string, {CHUNK} long, {RANK} int, {COUNT} long, ts timestamp, x double, {state}")
    ends = own.filter(F.col(RANK) == F.col(COUNT)).select("meter_id", CHUNK, COUNT, "_mean", "_weight", "_last")
    states = ends.groupBy("meter_id").applyInPandas(carry, "meter_id string, _of long, _before double, _left double")
    both = own.join(states.withColumnRenamed("_of", CHUNK), ["meter_id", CHUNK])
    left = F.col("_left") * F.pow(F.lit(r), F.col("_last"))
    mixed = F.when(left == 0, F.col("_mean")).otherwise((F.col("_mean") * F.col("_weight") + F.col("_before") * left) / (F.col("_weight") + left))
    result = F.when(F.col("_last") == 0, F.col("_before")).otherwise(mixed)
    return both.select("meter_id", "ts", F.col("x").alias(measure), F.nanvl(result, F.lit(None).cast("double")).alias("ewma"))


send_with_tasks(__name__)
