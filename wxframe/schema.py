"""Table schemas and the fixed codes of the observation data."""

from pyspark.sql import types as T

# Typed observation table: one row per station, day and element.
OBS_COLUMNS = [
    "station_id", "dt", "element", "value",
    "m_flag", "q_flag", "s_flag", "obs_time", "year",
]

OBS_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("dt", T.StringType()),
    T.StructField("element", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("m_flag", T.StringType()),
    T.StructField("q_flag", T.StringType()),
    T.StructField("s_flag", T.StringType()),
    T.StructField("obs_time", T.StringType()),
    T.StructField("year", T.IntegerType()),
])

# Raw lines of the yearly files, one row per line and delivery.
OBS_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# Four-column readings of the example load job.
MEASUREMENTS_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.LongType()),
    T.StructField("measurement", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Raw key<TAB>count lines of the key-summing job.
TALLY_LINES_SCHEMA = T.StructType([T.StructField("line", T.StringType())])

TABLE_SCHEMAS = {
    "daily_obs": OBS_SCHEMA,
    "obs_lines": OBS_LINES_SCHEMA,
    "measurements": MEASUREMENTS_SCHEMA,
    "tally_lines": TALLY_LINES_SCHEMA,
}

# Values that mean "no reading".
MISSING_SENTINELS = (9999, -9999)

# Quality flags that count as passed: blank, Z and W.
ACCEPTED_QUALITY_FLAGS = ("", "Z", "W")

# The two temperature elements every report is about.
TMAX = "TMAX"
TMIN = "TMIN"
TEMPERATURE_ELEMENTS = (TMAX, TMIN)

# The yearly files cover 2000 to 2018 (2018 is a partial year).
FIRST_YEAR = 2000
LAST_YEAR = 2018
DEFAULT_YEARS = tuple(range(FIRST_YEAR, LAST_YEAR + 1))

# Names of the cleaning rules, in reporting order.
RULE_MISSING_VALUE = "missing_value"
RULE_NO_SOURCE = "no_source"
RULE_FAILED_QUALITY = "failed_quality"
CLEANING_RULES = (RULE_MISSING_VALUE, RULE_NO_SOURCE, RULE_FAILED_QUALITY)
