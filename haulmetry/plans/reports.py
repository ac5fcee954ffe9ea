"""Read-only queries over the dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulmetry.analytics import (
    dashboards,
    fuel,
    odometer,
    orientation,
    phones,
    refuelling,
    speed,
    statistics,
    topic_health,
    trips,
)
from haulmetry.functions.columns import all_not_null
from haulmetry.operators import metrics, truck_messages
from haulmetry.operators.history import (
    READING_KEY,
    get_latest_readings,
    get_last_inserted_reading,
)
from haulmetry.operators.phone_messages import decode_sensor_values
from haulmetry.operators.speeding_join import join_speeding_in_blocks
from haulmetry.operators.steps import (
    resume_trips,
    with_running_totals,
    build_step_series,
)
from haulmetry.schemas import GYROSCOPE_FIELDS, LOG_POSITION, MEASURE_FIELDS
from haulmetry.sources.dataset import load


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode truck messages into typed readings, flagging corrupt ones."""
    decoded = truck_messages.decode_readings(_messages(spark, data_dir))
    return decoded.select(
        *LOG_POSITION, "truck_id", "ts_text", *MEASURE_FIELDS, "corrupt"
    )


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each truck message's event time, both at full precision and truncated to the second."""
    timestamped = truck_messages.decode_with_event_time(_messages(spark, data_dir))
    return timestamped.select(*LOG_POSITION, "ts_text", "event_ts", "event_second")


def history_speed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scaled speed and distance-to-speed ratio of each stored reading."""
    speed_metrics = metrics.with_distance_speed_ratio(
        metrics.scale_speed(_load_history(spark, data_dir))
    )
    return speed_metrics.select(
        "reading_id", *READING_KEY, "speed_doubled", "distance_engine_ratio"
    )


def speeding_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored readings above the speed limit."""
    return metrics.filter_speeding(_load_history(spark, data_dir)).drop("fuel_consumed")


def speeding_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored speeding reading to all readings for the same truck and second."""
    return join_speeding_in_blocks(
        _load_history(spark, data_dir).drop("fuel_consumed"), READING_KEY
    ).selectExpr(
        "reading_id AS speeding_id",
        "other_reading_id AS other_id",
        *READING_KEY,
        "distance_covered",
        "other_engine_speed AS engine_speed",
    )


def combine_metrics_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the scaled-speed and ratio views of the stored readings by column name."""
    return metrics.combine_metrics(_load_history(spark, data_dir), by_name=True).drop(
        *READING_KEY, *MEASURE_FIELDS
    )


def combine_metrics_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the two metric views by position to rebuild the streaming job's combined export from stored readings."""
    return metrics.combine_metrics(_load_history(spark, data_dir)).drop(
        *READING_KEY, *MEASURE_FIELDS
    )


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's latest stored reading, from which its trip resumes."""
    return get_latest_readings(_load_history(spark, data_dir))


def fleet_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last inserted reading across all trucks, as an indicator of ingestion progress."""
    return get_last_inserted_reading(_load_history(spark, data_dir))


def running_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driving step's distance and fuel rate, with running distance, fuel and tank level per truck."""
    return with_running_totals(build_step_series(_steps(spark, data_dir))).rows.select(
        "step_id",
        "truck_id",
        "step_km",
        "fuel_rate",
        "distance_covered",
        "fuel_consumed",
        "fuel_remaining",
    )


def resumed_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals resumed from the history table, to preview what ingesting the steps would store."""
    totals = resume_trips(_steps(spark, data_dir), _load_history(spark, data_dir))
    return totals.select(
        "step_id", "truck_id", "distance_covered", "fuel_consumed", "fuel_remaining"
    )


def range_until_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each truck's range on one tank and the step at which it runs out of fuel."""
    return fuel.compute_tank_range(_steps(spark, data_dir))


def refuel_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each truck's steps into refuel cycles."""
    return refuelling.summarise_refuel_cycles(_steps(spark, data_dir))


def fuel_by_speed_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fleet's driving time, distance and fuel by speed band."""
    return fuel.aggregate_by_speed_band(_steps(spark, data_dir))


def fuel_economy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all trucks by litres per 100 km."""
    return fuel.rank_by_fuel_economy(_steps(spark, data_dir))


def daily_truck_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance driven and fuel consumed per truck and day."""
    return fuel.daily_usage(_load_history(spark, data_dir))


def truck_fuel_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each truck's actual litres per km by linear regression of its fuel counter on its distance counter."""
    return fuel.fit_fuel_regression(_load_history(spark, data_dir))


def trip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each truck's stored readings into trips, splitting on long inactivity gaps."""
    return trips.summarise_trips(_load_history(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per hour."""
    return trips.hourly_concurrency(
        trips.summarise_trips(_load_history(spark, data_dir))
    )


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive speeding readings into episodes."""
    return speed.find_speeding_episodes(_load_history(spark, data_dir))


def stuck_speed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of readings in which a speed sensor was stuck."""
    return speed.detect_stuck_sensors(_load_history(spark, data_dir))


def top_speeders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten trucks with the most speeding readings on each day."""
    return speed.top_speeders(_load_history(spark, data_dir))


def rolling_speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sudden braking and speed spikes relative to a rolling window of each truck's preceding readings."""
    return speed.detect_speed_anomalies(_load_history(spark, data_dir))


def smoothed_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each truck's speed within each trip."""
    return speed.smooth_speed(_load_history(spark, data_dir))


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail speed percentiles, per truck and fleet-wide."""
    return speed.estimate_speed_percentiles(_load_history(spark, data_dir))


def lifetime_odometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a continuous odometer per truck, correcting for counter resets."""
    return odometer.correct_counter_resets(_load_history(spark, data_dir))


def odometer_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect physically impossible distance changes between consecutive readings."""
    return odometer.detect_odometer_anomalies(_load_history(spark, data_dir))


def odometer_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each truck's distance to one-minute intervals."""
    return odometer.resample(_load_history(spark, data_dir))


def odometer_curve_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings needed to reconstruct each truck's distance curve to within 100 metres."""
    return odometer.compress(_load_history(spark, data_dir))


def truck_minute_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each truck's measures over one-minute tumbling windows."""
    return dashboards.tumbling_averages(_load_history(spark, data_dir))


def fleet_sliding_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the fleet's measures over one-hour windows that slide every five minutes."""
    return dashboards.sliding_averages(_load_history(spark, data_dir))


def speed_chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each truck's speed series to the first, last, minimum and maximum readings per hour."""
    return dashboards.downsample_for_chart(_load_history(spark, data_dir))


def history_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the three stored measures."""
    return statistics.profile_measures(_load_history(spark, data_dir))


def measure_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and rank correlations between distance, speed and fuel."""
    return statistics.correlate_measures(_load_history(spark, data_dir))


def message_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count truck messages per minute, with a running total."""
    return topic_health.summarise_throughput(load(spark, data_dir, "truck_messages"))


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the truck and phone topics."""
    topics = {
        name: load(spark, data_dir, name)
        for name in ("truck_messages", "phone_messages")
    }
    return topic_health.find_offset_gaps(topics)


def delivery_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the device-to-broker delivery lag of truck messages per hour."""
    return topic_health.summarise_delivery_lag(_messages(spark, data_dir))


def out_of_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that arrived after a newer reading from the same truck."""
    return topic_health.find_out_of_order_messages(_messages(spark, data_dir))


def topic_history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the history table, reporting readings missing from either per truck and day."""
    return topic_health.reconcile(
        _messages(spark, data_dir), _load_history(spark, data_dir)
    )


def approx_active_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct trucks that sent messages on each day and over the trailing week."""
    return topic_health.estimate_active_trucks(load(spark, data_dir, "truck_messages"))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: trucks that send a disproportionate share of the topic's messages."""
    return topic_health.find_heavy_hitters(load(spark, data_dir, "truck_messages"))


def sensor_dump_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per phone, the dumps with no sensor values and those with complete values for each sensor."""
    return phones.dump_coverage(load(spark, data_dir, "sensor_dumps"))


def gyroscope_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gyroscope values of phone messages that have all three axes."""
    sensor_values = decode_sensor_values(load(spark, data_dir, "phone_messages"))
    return sensor_values.filter(all_not_null(*GYROSCOPE_FIELDS)).select(
        *LOG_POSITION, "device_id", "broker_ts", *GYROSCOPE_FIELDS
    )


def phone_motion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each phone's acceleration, rotation and heading per minute."""
    return phones.motion_per_minute(load(spark, data_dir, "phone_messages"))


def phone_truck_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each phone message to the latest stored reading of its truck."""
    return phones.join_latest_truck_reading(
        load(spark, data_dir, "phone_messages"), _load_history(spark, data_dir)
    )


def orientation_turn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the phone's rotation angle and turn rate for each recording."""
    return orientation.compute_turn_rates(load(spark, data_dir, "orientation_log"))


def orientation_yaw_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrap recorded yaw angles into a continuous series."""
    return orientation.unwrap_yaw(load(spark, data_dir, "orientation_log"))


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "truck_history")


def _steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "trip_steps")


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "truck_messages")
