"""Shared fixtures: a local Spark session, the test tables and DuckDB views over them."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))

TABLES = (
    "readings",
    "log_files",
    "ingest_ledger",
    "register_frames",
    "coil_frames",
    "xml_snapshots",
    "measure_defs",
)


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("PYTHONPATH", str(ROOT))
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("meterlytics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
    )
    existing = SparkSession.getActiveSession()
    if existing is None:
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="meterlytics-ckpt-"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_dir() / "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(pdf: pd.DataFrame) -> pd.DataFrame:
    """Rows in a canonical order: sorted on every column (floats rounded for the sort only)."""
    pdf = pdf.reset_index(drop=True).copy()
    terms = []
    for c in pdf.columns:
        col = pdf[c]
        if pd.api.types.is_datetime64_any_dtype(col) and getattr(col.dt, "tz", None) is not None:
            pdf[c] = col.dt.tz_convert(None)
        quoted = '"' + c.replace('"', '""') + '"'
        if pd.api.types.is_float_dtype(col):
            terms.append(f"round(CASE WHEN isnan({quoted}) THEN NULL ELSE {quoted} END, 6) NULLS FIRST")
        else:
            terms.append(f"{quoted} NULLS FIRST")
    con = duckdb.connect()
    con.register("rows_in", pdf)
    return con.execute(f"SELECT * FROM rows_in ORDER BY {', '.join(terms)}").fetchdf()


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel=1e-9, abs_=1e-9):
    """Order-insensitive comparison with a float tolerance; NULL and NaN count as equal."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g, w = _canon(got), _canon(want)
    for c in g.columns:
        a, b = g[c], w[c]
        numeric = pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b) and not pd.api.types.is_bool_dtype(a)
        if numeric:
            x, y = a.to_numpy(dtype=float), b.to_numpy(dtype=float)
            ok = np.isclose(x, y, rtol=rel, atol=abs_, equal_nan=True)
        elif pd.api.types.is_datetime64_any_dtype(a) or pd.api.types.is_datetime64_any_dtype(b):
            ok = (pd.to_datetime(a).to_numpy() == pd.to_datetime(b).to_numpy()) | (a.isna().to_numpy() & b.isna().to_numpy())
        else:
            na = a.isna().to_numpy() & b.isna().to_numpy()
            ok = na | (a.astype(str).to_numpy() == b.astype(str).to_numpy())
        if not ok.all():
            i = int(np.argmin(ok))
            raise AssertionError(f"column {c} differs at row {i}:\n got  {g.iloc[i].tolist()}\n want {w.iloc[i].tolist()}")


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()
