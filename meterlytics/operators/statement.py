"""Monthly energy from cumulative counters that may be reset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlytics.operators.decode import decode_float_registers, decode_int_registers
from meterlytics.operators.sequence import with_lags

# Statement column and the catalog name of its counter.
STATEMENT_COUNTERS = {
    "import_kwh": "kWhSYS_imp",
    "export_kwh": "kWh SYS_exp",
    "tariff1_kwh": "kWhSYS_T1_imp",
    "tariff2_kwh": "kWhSYS_T2_imp",
}


def monthly_energy(frames: DataFrame, defs: DataFrame) -> DataFrame:
    """kWh per meter and month from register frames: import, export and import by tariff.

    A rise of a counter since the meter's previous read is energy used in the month of the later
    read. After a fall the counter started again at zero, so its new value is what was used. A
    counter's first value adds nothing, and a month without any value of it is NULL. Of several
    values at one time the largest counts, so repeated frames change nothing.
    """
    counters = defs.filter(F.col("csv_code").isin(*STATEMENT_COUNTERS.values()))
    values = decode_int_registers(frames, counters).unionByName(decode_float_registers(frames, counters))
    reads = values.filter(F.col("value").isNotNull()).groupBy("meter_id", "csv_code", "ts").agg(F.max("value").alias("value"))
    steps = with_lags(reads, ["meter_id", "csv_code"], [F.col("ts")], ["value"], 1)
    rise = F.col("value") - F.col("value_lag1")
    used = F.when(F.col("value_lag1").isNull(), 0.0).when(rise < 0, F.col("value")).otherwise(rise)
    return steps.groupBy("meter_id", F.trunc("ts", "month").alias("month")).agg(
        *[(F.sum(F.when(F.col("csv_code") == code, used)) / 1000).alias(name) for name, code in STATEMENT_COUNTERS.items()]
    )
