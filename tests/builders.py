"""Builders for small test rows and tables. All stations, feeds and responses are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse import schemas
from spokehouse.sources.catalog import RAW_SCHEMAS, raw_path


def parse_timestamp(value: str | datetime | None) -> datetime | None:
    """Parse an ISO timestamp, passing non-strings through. Time-only strings default to 2024-01-15."""
    if not isinstance(value, str):
        return value
    return datetime.fromisoformat(value if "-" in value else f"2024-01-15 {value}")


def make_reading(
    station: str | None,
    time: str | datetime | None,
    bikes: int | None,
    racks: int | None = 10,
    **overrides,
):
    """Build a history row loaded ten minutes after its batch time."""
    return {
        "station_id": station,
        "station_name": f"Name of {station}",
        "bike_cnt": bikes,
        "rack_cnt": racks,
        "shared": 0,
        "latitude": 37.5665,
        "longitude": 126.978,
        "execution_date": parse_timestamp(time),
        "created_at": time and parse_timestamp(time) + timedelta(minutes=10),
    } | overrides


def make_forecast(
    issue_time: str | None,
    target_time: str | None,
    category: str | None,
    value: str | None,
    **overrides,
):
    """Build a forecast row for the home cell. `issue_time` and `target_time` are times of day on 2024-01-15."""
    return {
        "base_date": "20240115",
        "base_time": issue_time,
        "fcst_date": "20240115",
        "fcst_time": target_time,
        "category": category,
        "fcst_value": value,
        "nx": 60,
        "ny": 127,
        "created_at": parse_timestamp("00:00"),
    } | overrides


def make_station_element(station: str | None, bikes: object = "5", **overrides):
    """Build a station element in the station feed's format."""
    return {
        "stationId": station,
        "stationName": f"Name of {station}",
        "rackTotCnt": "10",
        "parkingBikeTotCnt": bikes,
        "shared": "0",
        "stationLatitude": "37.5665",
        "stationLongitude": "126.978",
    } | overrides


def make_station_body(*elements: object, total: object = None) -> str:
    """Build a valid JSON response body for the station feed."""
    total = len(elements) if total is None else total
    return json.dumps({"rentBikeStatus": {"list_total_count": total, "row": elements}})


def make_station_page(
    response_id: int,
    body: str | None,
    time: str | None = "10:00",
    run_at: str = "10:10",
    **overrides,
):
    """Build a landing row for the first page of feed 1."""
    return {
        "response_id": response_id,
        "feed_id": 1,
        "logical_time": time and f"{parse_timestamp(time).isoformat()}+00:00",
        "run_at": parse_timestamp(run_at),
        "start_index": 1,
        "end_index": 2,
        "http_status": 200,
        "body": body,
    } | overrides


def make_forecast_item(value: object = "5", **overrides):
    """Build an item in the forecast feed's format."""
    return {
        "baseDate": "20240115",
        "baseTime": "0200",
        "category": "TMP",
        "fcstDate": "20240115",
        "fcstTime": "0900",
        "fcstValue": value,
        "nx": 60,
        "ny": 127,
    } | overrides


def make_forecast_body(*items: object, total: object = None) -> str:
    """Build a valid JSON response body for the forecast feed."""
    total = len(items) if total is None else total
    return json.dumps(
        {"response": {"body": {"items": {"item": items}, "totalCount": total}}}
    )


def make_forecast_page(
    poll_id: int, body: str | None, polled_at: str | datetime = "03:00", **overrides
):
    """Build a landing row for a forecast poll of the home cell."""
    poll = {
        "poll_id": poll_id,
        "polled_at": parse_timestamp(polled_at),
        "nx": 60,
        "ny": 127,
    }
    return poll | {"http_status": 200, "body": body} | overrides


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = schemas.HISTORY
) -> DataFrame:
    """Create a DataFrame from `rows`."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_rows(path: Path | str, rows: list[dict], schema: StructType) -> str:
    """Atomically write `rows` to a single Parquet file, so a running stream never reads a partial file."""
    temp_path = Path(path).with_name(".draft")
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), temp_path)
    temp_path.rename(path)
    return str(path)


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write the given raw tables to a data folder. Omitted tables are written empty."""
    for name, schema in RAW_SCHEMAS.items():
        write_rows(raw_path(str(folder), name), tables.get(name, []), schema)
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect `columns` (all by default) as a sorted list of tuples, or of scalars for a single column."""
    selected_df = df.select(*columns) if columns else df
    sorted_rows = sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )
    return (
        [row[0] for row in sorted_rows]
        if len(selected_df.columns) == 1
        else sorted_rows
    )


def list_data_files(path: str) -> set[str]:
    """Recursively list the Parquet files under `path`. Every write produces new file names."""
    return {str(file) for file in Path(path).rglob("*.parquet")}


def get_partition_days(paths: set[str]) -> set[str]:
    """Extract the `batch_day` partition values from `paths`."""
    return {path.rpartition("batch_day=")[2] for path in paths if "batch_day=" in path}
