"""Power spectrum and spectrogram of per-meter series, evenly spaced by assumption.

**Whole-series spectrum.**  A meter-year at five seconds is millions of values, too many for
one task, and the series length ``N`` is arbitrary.  The DFT is turned into a convolution
(Bluestein): ``X_k = c_k^* sum_n (x_n c_n^*) c_{k-n}`` with ``c_m = exp(i pi m^2 / N)``.  The
convolution takes FFTs of a power-of-two length ``M >= 2N - 1``, seen as a matrix of
``M1 x M2`` values with ``M1, M2 ~ sqrt(M)``.  Three passes do it: one over blocks of columns,
one over blocks of rows (forward, product and back), one over blocks of columns again.  The
chirp ``c`` is computed where it is needed, and values travel between passes as square blocks.
A group holds a bounded number of values however long a series is; a short series is one block.
Since ``|c_k| = 1``, ``|X_k|^2`` is the squared modulus of the convolution itself.

**Spectrogram.**  Overlapping segments are cut from runs of consecutive values, many segments
to a run, and the Hann-windowed FFTs of a run are one NumPy call.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlytics.functions.columns import clean
from meterlytics.functions.shipping import send_with_tasks
from meterlytics.operators.distributions import value_order
from meterlytics.operators.sequence import CHUNK, COUNT, OFFSET, RANK, chunk_offsets, chunked

KEYS = ["meter_id"]
# Complex values that one group of a transform holds (4 MB), unless one row or column is longer.
GROUP_VALUES = 1 << 18
# Segments of a spectrogram that are transformed together.
SEGMENTS = 64

BLOCK_SCHEMA = "meter_id string, g long, part long, length long, block binary"


def _series(readings: DataFrame, measure: str) -> DataFrame:
    """Counted values of each meter with their position ``n`` and the series' length.

    Both come from the per-chunk table, joined on the key the values are already dealt by.
    """
    vals = readings.select("meter_id", "ts", clean(measure).alias("x")).filter(F.col("x").isNotNull())
    d = chunked(vals, KEYS, value_order("x"))
    offsets = chunk_offsets(d, KEYS).withColumn("length", F.sum(COUNT).over(Window.partitionBy(*KEYS)))
    placed = d.join(offsets.select(*KEYS, CHUNK, OFFSET, "length"), [*KEYS, CHUNK])
    return placed.select("meter_id", "ts", "x", (F.col(OFFSET) + F.col(RANK) - 1).alias("n"), "length")


class _Grid:
    """How a series of ``n`` values is laid out: binary logarithms of the matrix's rows and
    columns, and of the rows and columns that a block has."""

    def __init__(self, n: int, group_values: int):
        total = max(1, (2 * n - 2).bit_length())
        room = group_values.bit_length() - 1
        self.rows = (total + 1) // 2
        self.cols = total - self.rows
        self.block_rows = min(self.rows, max(0, room - self.cols))
        self.block_cols = min(self.cols, max(0, room - self.rows))
        self.size = 1 << total

    def rows_of(self, block: int) -> np.ndarray:
        return (block << self.block_rows) + np.arange(1 << self.block_rows)

    def cols_of(self, block: int) -> np.ndarray:
        return (block << self.block_cols) + np.arange(1 << self.block_cols)

    def turn(self, rows: np.ndarray, cols: np.ndarray, sign: int) -> np.ndarray:
        return np.exp(sign * 2j * np.pi * np.outer(rows, cols) / self.size)


def _column_block(group_values: int):
    """The same layout's block of columns that position ``n`` lies in, as a column expression."""
    room = group_values.bit_length() - 1
    total = F.length(F.bin(2 * F.col("length") - 2))
    rows = F.floor((total + 1) / 2)
    cols = total - rows
    width = F.least(cols, F.greatest(F.lit(0), F.lit(room) - rows))
    column = F.pmod(F.col("n"), F.pow(F.lit(2.0), cols).cast("long"))
    return F.floor(column / F.pow(F.lit(2.0), width)).cast("long")


def _chirp(m: np.ndarray, n: int) -> np.ndarray:
    """``exp(i pi m^2 / n)``; the square is reduced in whole numbers, exact below three billion."""
    return np.exp(1j * np.pi * ((m * m) % (2 * n)) / n)


def _blocks(pdf: pd.DataFrame, shape: tuple[int, ...], axis: int) -> np.ndarray:
    parts = [np.frombuffer(b, dtype=complex).reshape(shape) for b in pdf.sort_values("part")["block"]]
    return np.concatenate(parts, axis=axis)


def _sent(meter: str, part: int, n: int, blocks: list[np.ndarray]) -> pd.DataFrame:
    return pd.DataFrame(
        {"meter_id": meter, "g": range(len(blocks)), "part": part, "length": n, "block": [b.tobytes() for b in blocks]}
    )


def power_spectrum(
    readings: DataFrame, measure: str = "PSYS", spacing: float = 5.0, group_values: int = GROUP_VALUES
) -> DataFrame:
    """Unnormalised two-sided power spectrum ``|X_k|^2`` of each meter's whole series, its
    ``10 log10`` (NULL at 0) and the frequency ``k / (N d)`` folded to negative from N/2 on."""

    def columns_forward(pdf: pd.DataFrame) -> pd.DataFrame:
        n, g = int(pdf["length"].iloc[0]), int(pdf["g"].iloc[0])
        grid = _Grid(n, group_values)
        cols, pos = grid.cols_of(g), pdf["n"].to_numpy(dtype=np.int64)
        both = np.zeros((2, 1 << grid.rows, len(cols)), dtype=complex)
        both[0, pos >> grid.cols, (pos & ((1 << grid.cols) - 1)) - cols[0]] = pdf["x"].to_numpy(dtype=float) * _chirp(pos, n).conj()
        m = (np.arange(1 << grid.rows)[:, None] << grid.cols) + cols
        m = np.minimum(m, grid.size - m)
        both[1] = np.where(m < n, _chirp(np.minimum(m, n), n), 0)
        out = np.fft.fft(both, axis=1) * grid.turn(np.arange(1 << grid.rows), cols, -1)
        return _sent(pdf["meter_id"].iloc[0], g, n, np.split(out, 1 << (grid.rows - grid.block_rows), axis=1))

    def rows_product(pdf: pd.DataFrame) -> pd.DataFrame:
        n, g = int(pdf["length"].iloc[0]), int(pdf["g"].iloc[0])
        grid = _Grid(n, group_values)
        both = np.fft.fft(_blocks(pdf, (2, 1 << grid.block_rows, 1 << grid.block_cols), 2), axis=2)
        out = np.fft.ifft(both[0] * both[1], axis=1) * grid.turn(grid.rows_of(g), np.arange(1 << grid.cols), 1)
        return _sent(pdf["meter_id"].iloc[0], g, n, np.split(out, 1 << (grid.cols - grid.block_cols), axis=1))

    def columns_back(pdf: pd.DataFrame) -> pd.DataFrame:
        n, g = int(pdf["length"].iloc[0]), int(pdf["g"].iloc[0])
        grid = _Grid(n, group_values)
        out = np.fft.ifft(_blocks(pdf, (1 << grid.block_rows, 1 << grid.block_cols), 0), axis=0)
        k = (np.arange(1 << grid.rows)[:, None] << grid.cols) + grid.cols_of(g)
        kept = k < n
        k = k[kept]
        freq = np.where(2 * k < n, k, k - n) / (n * spacing)
        return pd.DataFrame({"meter_id": pdf["meter_id"].iloc[0], "k": k, "freq_hz": freq, "power": np.abs(out[kept]) ** 2})

    dealt = _series(readings, measure).select("meter_id", _column_block(group_values).alias("g"), "n", "x", "length")
    columns = dealt.groupBy("meter_id", "g").applyInPandas(columns_forward, BLOCK_SCHEMA)
    rows = columns.groupBy("meter_id", "g").applyInPandas(rows_product, BLOCK_SCHEMA)
    power = rows.groupBy("meter_id", "g").applyInPandas(columns_back, "meter_id string, k long, freq_hz double, power double")
    return power.withColumn("power_db", F.when(F.col("power") > 0, 10.0 * F.log10("power")))


def positive_spectrum(readings: DataFrame, measure: str = "P1", spacing: float = 5.0) -> DataFrame:
    """The positive frequencies of ``power_spectrum``: without the mean and, for an even number of
    values, without the highest frequency."""
    return power_spectrum(readings, measure, spacing).filter(F.col("freq_hz") > 0)


def spectrogram(
    readings: DataFrame, measure: str = "PSYS", nfft: int = 1024, fs: float = 12.0, overlap: int = 128
) -> DataFrame:
    """Short-time PSD per meter over whole Hann-windowed segments, one-sided, frequency in
    cycles per unit of ``fs`` (per minute by default)."""
    step = nfft - overlap
    if step <= 0:
        raise ValueError("overlap must be smaller than nfft")
    # Value n lies in segment s when s * step <= n < s * step + nfft. Segments are dealt in runs,
    # so a value goes to more than one group only where two runs meet.
    first = F.greatest(F.lit(0), F.floor((F.col("n") - nfft) / F.lit(step)) + 1)
    last = F.least(F.floor(F.col("n") / F.lit(step)), F.floor((F.col("length") - nfft) / F.lit(step)))
    members = (
        _series(readings, measure)
        .filter((F.col("length") >= nfft) & (first <= last))
        .select("meter_id", "ts", "n", "x", F.explode(F.sequence(F.floor(first / SEGMENTS), F.floor(last / SEGMENTS))).alias("run"))
    )
    window = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(nfft) / (nfft - 1))
    scale = fs * float(np.sum(window * window))
    half = nfft // 2

    def per_run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("n")
        cut = np.lib.stride_tricks.sliding_window_view(pdf["x"].to_numpy(dtype=float), nfft)[::step][:SEGMENTS]
        psd = np.abs(np.fft.rfft(window * cut, axis=1)) ** 2 / scale
        psd[:, 1:half] *= 2.0
        count, k = len(cut), np.arange(half + 1)
        segment = int(pdf["run"].iloc[0]) * SEGMENTS + np.arange(count)
        return pd.DataFrame(
            {
                "meter_id": pdf["meter_id"].iloc[0],
                "segment": np.repeat(segment, half + 1).astype(np.int32),
                "segment_start": np.repeat(pdf["ts"].to_numpy()[::step][:count], half + 1),
                "k": np.tile(k, count).astype(np.int32),
                "freq_per_min": np.tile(fs * k / nfft, count),
                "psd": psd.ravel(),
            }
        )

    return members.groupBy("meter_id", "run").applyInPandas(
        per_run, "meter_id string, segment int, segment_start timestamp, k int, freq_per_min double, psd double"
    )


send_with_tasks(__name__)
