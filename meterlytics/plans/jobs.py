"""Named jobs over a tables folder: each reads the stored tables and runs one operator.

Every job takes ``(spark, tables_dir)`` and returns a lazy DataFrame; parameters are the
operators' defaults (the values the reports have always used), written out here so a job's
meaning is visible in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlytics.operators import alarms, appliances, decode, distributions, energy, formatting, quality, select
from meterlytics.operators import resample as binning
from meterlytics.operators import profiles, smoothing, spectral, throttle
from meterlytics.plans.ingest import unseen_files
from meterlytics.sources import logs, xml
from meterlytics.sources.tables import (
    COIL_FRAMES,
    INGEST_LEDGER,
    LOG_FILES,
    REGISTER_FRAMES,
    STEADY_READINGS,
    XML_SNAPSHOTS,
    read_measure_defs,
    read_readings,
    read_table,
)


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_readings(spark, tables_dir)


def _defs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_measure_defs(spark, tables_dir)


# Energy --------------------------------------------------------------------------------


def energy_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kWh per meter, phase and day, blanked on days without data near both midnights."""
    return energy.energy_per_day(_readings(spark, tables_dir), minutes=10)


def energy_per_day_unmasked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.energy_per_day_unmasked(_readings(spark, tables_dir))


def interval_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kWh per meter and quarter hour, estimated where the counter wasn't read."""
    return energy.interval_energy(_readings(spark, tables_dir))


def energy_per_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.energy_per_week(_readings(spark, tables_dir))


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.weekday_profile(_readings(spark, tables_dir), minutes=10)


def weekday_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.weekday_box(_readings(spark, tables_dir), minutes=10)


def fleet_daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.fleet_daily_energy(_readings(spark, tables_dir), minutes=10)


def fleet_weekday_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.fleet_weekday_quantiles_approx(_readings(spark, tables_dir), minutes=10)


def energy_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.energy_trend(_readings(spark, tables_dir))


def detrend_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.detrend_energy(_readings(spark, tables_dir))


def daily_meter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.daily_meter_summary(_readings(spark, tables_dir), minutes=10)


# Quality -------------------------------------------------------------------------------


def time_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.time_extent(_readings(spark, tables_dir))


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.daily_counts(_readings(spark, tables_dir))


def count_outlier_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.count_outlier_days(_readings(spark, tables_dir), low=16000, high=17000)


def day_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.day_completeness(_readings(spark, tables_dir), minutes=10)


def distinct_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.distinct_days(_readings(spark, tables_dir))


def data_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.data_quality_checks(_readings(spark, tables_dir))


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_readings(_readings(spark, tables_dir))


def counter_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.counter_resets(_readings(spark, tables_dir))


# Selection -----------------------------------------------------------------------------


def select_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select.select_measures(_readings(spark, tables_dir), _defs(spark, tables_dir), ["V1", "P∑", "30", "F"])


def select_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select.select_group(_readings(spark, tables_dir), _defs(spark, tables_dir), "real_time")


def select_phase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select.select_phase(_readings(spark, tables_dir), _defs(spark, tables_dir), "1")


def slice_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select.slice_time(_readings(spark, tables_dir), "2025-03-01", "2025-03-07")


def slice_relative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select.slice_relative(_readings(spark, tables_dir), "last_week", today="2025-06-15")


def between_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select.between_time(_readings(spark, tables_dir), "22:00:00", "06:00:00")


def apparent_energy_combined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select.apparent_energy_combined(_readings(spark, tables_dir))


def derived_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select.derived_units(_readings(spark, tables_dir))


def annotate_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select.annotate_long(_readings(spark, tables_dir), _defs(spark, tables_dir))


def power_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select.power_series(_readings(spark, tables_dir))


def measures_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select.measures_present(_readings(spark, tables_dir), _defs(spark, tables_dir))


# Resampling and profiles ---------------------------------------------------------------


def resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return binning.resample(_readings(spark, tables_dir), "PSYS", "15 minutes")


def dense_hourly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return binning.dense_hourly_mean(_readings(spark, tables_dir), "PSYS", "1 hour")


def power_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return binning.power_band(_readings(spark, tables_dir), width="5 minutes")


def dashboard_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return binning.dashboard_series(_readings(spark, tables_dir), "power", "yesterday", today="2025-06-16", width="2 minutes")


def stacked_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    return binning.stacked_power(_readings(spark, tables_dir), "5 minutes")


def day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return binning.day_profile(_readings(spark, tables_dir))


def step_noise(spark: SparkSession, tables_dir: str) -> DataFrame:
    return binning.step_noise(_readings(spark, tables_dir), "PSYS", limit=50.0, width="5 minutes")


def rolling_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return binning.rolling_mean(_readings(spark, tables_dir), "PSYS", rows=60)


# Distributions and steps ---------------------------------------------------------------


def describe_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.describe_measures(_readings(spark, tables_dir))


def describe_measures_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.describe_measures_approx(_readings(spark, tables_dir))


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.histogram(_readings(spark, tables_dir), "P1", 0.0, 4000.0, 400)


def step_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.step_histogram(_readings(spark, tables_dir), "PSYS", 4, 1.0, 1000.0, 999)


def daily_step_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.daily_step_histogram(_readings(spark, tables_dir))


def pooled_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.pooled_steps(_readings(spark, tables_dir), "PSYS", 4)


def diff_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.diff_series(_readings(spark, tables_dir), "PSYS", 1)


# Formatting ----------------------------------------------------------------------------


def format_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return formatting.format_log_lines(_readings(spark, tables_dir))


def format_plain_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return formatting.format_plain_log_lines(_readings(spark, tables_dir))


# Alarms --------------------------------------------------------------------------------


def decode_alarm_bits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alarms.decode_alarm_bits(read_table(spark, tables_dir, COIL_FRAMES))


def active_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alarms.active_alarms(read_table(spark, tables_dir, COIL_FRAMES))


def alarm_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alarms.alarm_counts_daily(read_table(spark, tables_dir, COIL_FRAMES))


def alarm_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alarms.alarm_episodes(read_table(spark, tables_dir, COIL_FRAMES))


def threshold_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alarms.threshold_alarms(_readings(spark, tables_dir), v_nom=230.0, i_start=0.02, i_full=80.0)


# Register frames -----------------------------------------------------------------------


def validate_register_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.validate_register_frames(read_table(spark, tables_dir, REGISTER_FRAMES))


def decode_int_registers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_int_registers(read_table(spark, tables_dir, REGISTER_FRAMES), _defs(spark, tables_dir))


def decode_float_registers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_float_registers(read_table(spark, tables_dir, REGISTER_FRAMES), _defs(spark, tables_dir))


def decode_device_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_device_info(read_table(spark, tables_dir, REGISTER_FRAMES))


def decode_partial_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_partial_status(read_table(spark, tables_dir, REGISTER_FRAMES), _defs(spark, tables_dir))


def device_info_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.device_info_history(read_table(spark, tables_dir, REGISTER_FRAMES))


def assemble_register_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.assemble_register_snapshots(read_table(spark, tables_dir, REGISTER_FRAMES), _defs(spark, tables_dir))


# XML documents -------------------------------------------------------------------------


def validate_xml_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xml.validate_xml_snapshots(read_table(spark, tables_dir, XML_SNAPSHOTS))


def parse_xml_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xml.parse_xml_snapshots(read_table(spark, tables_dir, XML_SNAPSHOTS))


# Text logs -----------------------------------------------------------------------------


def parse_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.parse_log_files(read_table(spark, tables_dir, LOG_FILES))


def rejected_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.rejected_log_lines(read_table(spark, tables_dir, LOG_FILES))


def unseen_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unseen_files(read_table(spark, tables_dir, LOG_FILES), read_table(spark, tables_dir, INGEST_LEDGER))


# Sequences, smoothing and spectra ------------------------------------------------------


def ewma(spark: SparkSession, tables_dir: str) -> DataFrame:
    return smoothing.ewma(_readings(spark, tables_dir), "PSYS", span=20.0)


def throttle_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throttle.throttle_snapshots(_readings(spark, tables_dir), min_interval=5.0)


def throttle_hold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throttle.throttle_hold(_readings(spark, tables_dir), min_interval=5.0)


def power_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spectral.power_spectrum(_readings(spark, tables_dir), "PSYS", spacing=5.0)


def spectrogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spectral.spectrogram(_readings(spark, tables_dir), "PSYS", nfft=1024, fs=12.0, overlap=128)


def power_spectrum_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive frequencies of the power of meters that log every five seconds."""
    return spectral.positive_spectrum(read_table(spark, tables_dir, STEADY_READINGS), "P1", spacing=5.0)


# General series and checks --------------------------------------------------------------


def measure_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-minute means of apparent, active and absolute reactive power over all time."""
    return binning.measure_series(_readings(spark, tables_dir), ("SSYS", "PSYS", "abs_QSYS"), "", "2 minutes")


def resample_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All statistics of voltage, current and frequency in five-minute bins."""
    return binning.resample_statistics(_readings(spark, tables_dir), ("V1N", "A1", "F"), "5 minutes")


def report_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts, time span and completeness of every day of the meters that log every five seconds."""
    return quality.day_checks(read_table(spark, tables_dir, STEADY_READINGS), minutes=10, low=16_000, high=17_000)


def load_profile_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four groups of meters with similar typical days."""
    return profiles.load_profile_groups(_readings(spark, tables_dir), k=4)


def appliance_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When appliances of fixed power were switched on and off, per phase."""
    return appliances.appliance_runs(read_table(spark, tables_dir, STEADY_READINGS), noise=50.0, match=20.0)
