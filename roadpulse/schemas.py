"""Column lists and types of the stored tables."""

from __future__ import annotations

# The twelve typed fields of one hourly reading, in file order after the time.
READING_COLUMNS = [
    "station_id", "sample_datetime", "district", "freeway", "direction_of_travel",
    "lane_type", "station_length_mi", "samples", "pct_observed", "total_flow_veh",
    "avg_occupancy", "avg_speed_mph",
]

# Lineage columns stamped on every raw reading.
RAW_LINEAGE_COLUMNS = ["ingest_batch_id", "ingest_ts", "file_name", "file_row_number"]

# Deduplicated staging: one row per station and hour.
STAGING_COLUMNS = READING_COLUMNS + ["ingest_batch_id"]

# The ten value columns that a corrected reading may change.
READING_VALUE_COLUMNS = READING_COLUMNS[2:]

# Attributes whose change opens a new station version.
TRACKED_ATTRIBUTES = ["freeway", "direction_of_travel", "district", "lane_type"]

# Metadata fields of one station snapshot, in file order.
META_COLUMNS = [
    "station_id", "freeway", "direction_of_travel", "district", "county_id", "city_id",
    "state_pm", "abs_pm", "latitude", "longitude", "length_mi", "station_type",
    "lane_count", "station_name",
]

# Metadata copied onto current station versions by enrichment.
ENRICHED_COLUMNS = [
    "latitude", "longitude", "length_mi", "lane_count", "state_pm", "abs_pm",
    "county_id", "city_id",
]

FACT_COLUMNS = [
    "station_id", "sample_datetime", "freeway", "direction_of_travel", "district",
    "date_key", "hour_of_day", "samples", "pct_observed", "total_flow_veh",
    "avg_occupancy", "avg_speed_mph", "free_flow_speed_mph", "delay_min_per_veh",
    "delay_veh_hours", "vmt", "vht", "ingest_batch_id",
]

ROLLUP_KEYS = ["station_id", "freeway", "direction_of_travel", "district", "date_key"]

# The stored rollup also tells station versions apart.
VERSION_ROLLUP_KEYS = ["station_id", "version_from", *ROLLUP_KEYS[1:]]

ROLLUP_MEASURES = [
    "hours_observed", "total_flow_veh", "avg_occupancy", "avg_speed_mph",
    "peak_hour_speed_mph", "total_delay_veh_hours", "total_vmt", "total_vht",
]

ROLLUP_COLUMNS = ROLLUP_KEYS + ROLLUP_MEASURES
VERSION_ROLLUP_COLUMNS = VERSION_ROLLUP_KEYS + ROLLUP_MEASURES

# Hourly text fields: name and Spark type, in file order after the timestamp.
HOURLY_FIELD_TYPES = [
    ("station_id", "bigint"), ("district", "int"), ("freeway", "int"),
    ("direction_of_travel", "string"), ("lane_type", "string"),
    ("station_length_mi", "decimal(6,3)"), ("samples", "bigint"),
    ("pct_observed", "decimal(5,2)"), ("total_flow_veh", "decimal(10,2)"),
    ("avg_occupancy", "decimal(8,6)"), ("avg_speed_mph", "decimal(6,2)"),
]

# Metadata text fields: name and Spark type, in file order.
META_FIELD_TYPES = [
    ("station_id", "bigint"), ("freeway", "int"), ("direction_of_travel", "string"),
    ("district", "int"), ("county_id", "int"), ("city_id", "bigint"),
    ("state_pm", "string"), ("abs_pm", "decimal(8,3)"), ("latitude", "decimal(9,6)"),
    ("longitude", "decimal(9,6)"), ("length_mi", "decimal(6,3)"),
    ("station_type", "string"), ("lane_count", "int"), ("station_name", "string"),
]

# Maximum text lengths enforced at load.
HOURLY_TEXT_LIMITS = {"direction_of_travel": 2, "lane_type": 4}
META_TEXT_LIMITS = {"direction_of_travel": 2, "state_pm": 20, "station_type": 4,
                    "station_name": 200}
