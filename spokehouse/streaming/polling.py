"""Scheduled polling of the live feeds."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse import schemas
from spokehouse.functions.times import format_iso_time, hour_start, mark_at_or_before
from spokehouse.jobs.fetch import fetch_forecasts, fetch_station_pages
from spokehouse.operators.forecasts import with_due_issue
from spokehouse.operators.relational import anti_join
from spokehouse.scratch import materialize, scratch_space
from spokehouse.sources.catalog import Warehouse
from spokehouse.sources.feeds import cross_join_times, build_forecast_requests
from spokehouse.sources.services import FeedService
from spokehouse.sources.tables import PartitionedTable
from spokehouse.streaming.runner import start_job

POLL_LOG = schemas.schema(
    feed=schemas.TEXT,
    due_at=schemas.TIME,
    requests=schemas.LONG,
    succeeded=schemas.LONG,
    responses=schemas.LONG,
    body_bytes=schemas.LONG,
)


def create_tick_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per micro-batch, with the current UTC time in `tick`."""
    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return rate_stream.select(
        F.timestamp_add(
            "MICROSECOND", F.unix_micros(F.current_timestamp()), epoch
        ).alias("tick")
    )


@dataclass(frozen=True)
class FeedPoller:
    """Polls the station feeds once per schedule interval and the forecasts hourly, and lands every response.

    `feeds` holds the `feed_id` and `page_size` of each station feed. `read_cells` is called on every forecast
    poll so that the grid cells of new stations are picked up. Intervals missed while the poller is down
    are not backfilled, because a live feed only serves current data.
    """

    warehouse: Warehouse
    feeds: DataFrame
    read_cells: Callable[[], DataFrame]
    station_service: FeedService
    forecast_service: FeedService

    @property
    def log(self) -> PartitionedTable:
        """The poll log table, with one row of request metrics per feed and scheduled time."""
        return self.warehouse.monthly("reports/poll_log", POLL_LOG, "due_at")

    def start(
        self, ticks: DataFrame | None = None, every: str | None = "10 minutes"
    ) -> StreamingQuery:
        """Start polling on a stream of `tick` timestamps, by default from `create_tick_stream`."""
        ticks = create_tick_stream(self.warehouse.spark) if ticks is None else ticks
        return start_job("polling", ticks, self.warehouse, self.poll, every)

    def poll(self, ticks: DataFrame) -> None:
        """Run the polls that are due at `ticks` and not yet logged."""
        schedules = {
            "stations": (mark_at_or_before, self._poll_stations),
            "forecasts": (hour_start, self._poll_forecasts),
        }
        for feed, (get_due_time, poll_feed) in schedules.items():
            with scratch_space(self.warehouse.spark):
                pending_polls = self._not_yet_polled(
                    ticks, feed, get_due_time(F.col("tick"))
                )
                if not pending_polls.isEmpty():
                    self.log.append(_summarize_outcomes(poll_feed(pending_polls)))

    def _not_yet_polled(self, ticks: DataFrame, feed: str, due_at: Column) -> DataFrame:
        due_polls = (
            ticks.groupBy(due_at.alias("due_at"))
            .agg(F.min("tick").alias("run_at"))
            .withColumn("feed", F.lit(feed))
        )
        return materialize(
            anti_join(
                due_polls,
                self.log.read(self.log.partitions_of(due_polls)).select(
                    "feed", "due_at"
                ),
            )
        )

    def _poll_stations(self, polls: DataFrame) -> DataFrame:
        polls = polls.withColumn("logical_time", format_iso_time(F.col("due_at")))
        runs = cross_join_times(
            self.feeds.select("feed_id", "page_size"),
            polls.select("logical_time", "run_at"),
        )
        outcomes = fetch_station_pages(
            runs, self.station_service, self.warehouse.station_landing
        )
        return polls.join(outcomes, "logical_time", "left")

    def _poll_forecasts(self, polls: DataFrame) -> DataFrame:
        requests = build_forecast_requests(
            self.read_cells(), with_due_issue(polls.select("due_at"), F.col("due_at"))
        )
        return polls.join(
            fetch_forecasts(requests, self.forecast_service, self.warehouse),
            "due_at",
            "left",
        )


def _summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("feed", "due_at").agg(
        F.count("outcome").alias("requests"),
        (F.count("outcome") - F.count("reason")).alias("succeeded"),
        F.coalesce(F.sum("attempts"), F.lit(0)).alias("responses"),
        F.coalesce(F.sum("body_bytes"), F.lit(0)).alias("body_bytes"),
    )
