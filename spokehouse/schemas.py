"""Schemas of the raw inputs and the stored tables. The library never uses schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by `columns` as nullable fields."""
    fields = [field for part in parts for field in part]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per station and snapshot. execution_date is the batch time and created_at the load time.
HISTORY = schema(
    rack_cnt=INT,
    station_name=TEXT,
    bike_cnt=INT,
    shared=INT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    station_id=TEXT,
    execution_date=TIME,
    created_at=TIME,
)

# The history as stored in the warehouse. feed_id is null for rows whose source is unknown.
FEED_HISTORY = schema(schema(feed_id=LONG), HISTORY)

STATION_TEXT = schema(
    rack_cnt=TEXT,
    station_name=TEXT,
    bike_cnt=TEXT,
    shared=TEXT,
    latitude=TEXT,
    longitude=TEXT,
    station_id=TEXT,
)

# Legacy history, with the numeric columns stored as strings.
TEXT_HISTORY = schema(STATION_TEXT, execution_date=TIME)

# One row per grid cell, issue (base_*), target hour (fcst_*) and category.
FORECASTS = schema(
    base_date=TEXT,
    base_time=TEXT,
    fcst_date=TEXT,
    fcst_time=TEXT,
    category=TEXT,
    fcst_value=TEXT,
    nx=INT,
    ny=INT,
    created_at=TIME,
)

# Identifies the forecast issue that a row was delivered with. Reloads overwrite by this key rather than by
# the row's own fields, which can be missing from individual items.
ISSUE_KEY = schema(issue_date=TEXT, issue_time=TEXT, issue_nx=INT, issue_ny=INT)
DELIVERED_FORECASTS = schema(FORECASTS, ISSUE_KEY, poll_id=LONG)

STATION_PAGES = schema(
    response_id=LONG,
    feed_id=LONG,
    logical_time=TEXT,
    run_at=TIME,
    start_index=INT,
    end_index=INT,
    http_status=INT,
    body=TEXT,
)

FORECAST_PAGES = schema(
    poll_id=LONG, polled_at=TIME, nx=INT, ny=INT, http_status=INT, body=TEXT
)

RUN_KEY = schema(feed_id=LONG, logical_time=TEXT, run_at=TIME, execution_date=TIME)
DROPPED_RUNS = schema(RUN_KEY, reason=TEXT)
QUARANTINED_ELEMENTS = schema(
    RUN_KEY, STATION_TEXT, response_id=LONG, item_no=INT, reason=TEXT
)
QUARANTINED_TEXT = schema(TEXT_HISTORY, reason=TEXT)
REJECTED_POLLS = schema(
    poll_id=LONG, polled_at=TIME, nx=INT, ny=INT, http_status=INT, reason=TEXT
)
FAILED_POLLS = schema(
    nx=INT, ny=INT, due_at=TIME, attempts=INT, poll_id=LONG, reason=TEXT
)
FEED_ALERTS = schema(
    feed=TEXT, feed_id=LONG, nx=INT, ny=INT, task_time=TIME, failed_at=TIME, reason=TEXT
)

# In staging and downstream, created_at is the batch time and the load time is dropped.
READINGS = schema(
    station_id=TEXT,
    station_name=TEXT,
    rack_count=INT,
    bike_count=INT,
    shared_count=INT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    created_at=TIME,
)
STAGED_READINGS = schema(schema(bike_status_id=TEXT), READINGS)

LATEST_FORECASTS = schema(
    nx=INT,
    ny=INT,
    fcst_date=TEXT,
    fcst_time=TEXT,
    category=TEXT,
    base_date=TEXT,
    base_time=TEXT,
    fcst_timestamp=TIME,
    fcst_value=TEXT,
)

STATION_DIMENSION = schema(
    station_id=TEXT, station_name=TEXT, latitude=DOUBLE, longitude=DOUBLE
)
STATION_ENTRIES = schema(STATION_DIMENSION, last_seen=TIME)
STATUS_FACT = schema(
    created_at=TIME, station_id=TEXT, rack_count=INT, bike_count=INT, load_rate=DOUBLE
)

WEATHER = schema(temp=DOUBLE, rain_type=DOUBLE, rain_prob=DOUBLE, humidity=DOUBLE)
USAGE = schema(avg_utilization_rate=DOUBLE, estimated_rentals=LONG)
HOURLY_MART = schema(schema(datum_hour=TIME), USAGE, WEATHER)
CELL_HOURLY_MART = schema(
    schema(nx=INT, ny=INT, datum_hour=TIME, stations=LONG), USAGE, WEATHER
)

# A time span of one station's readings, summarized by its first and last bike counts.
COUNT_SPANS = schema(
    station_id=TEXT, first_seen=TIME, last_seen=TIME, opening=INT, closing=INT
)

QUALITY_REPORT = schema(
    check_name=TEXT, column_name=TEXT, failures=LONG, passed=BOOLEAN
)
CHECK_REPORT = schema(
    table_name=TEXT,
    column_name=TEXT,
    check_name=TEXT,
    checked_rows=LONG,
    failures=LONG,
    passed=BOOLEAN,
)
BATCH_QUALITY_METRICS = schema(
    execution_date=TIME,
    readings=LONG,
    duplicate_keys=LONG,
    null_ids=LONG,
    negative_racks=LONG,
)
