"""The scheduled station cycle: load new pages, rebuild the marts and run the data quality checks."""

import logging
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime

from pyspark.sql import DataFrame

from spokehouse.jobs.history import replace_batches
from spokehouse.jobs.loads import ingest_station_pages
from spokehouse.jobs.marts import write_marts, write_quality_report
from spokehouse.operators.staging import packed_history, stage_stations
from spokehouse.operators.station_feed import StationDelivery
from spokehouse.sources.catalog import Warehouse

_log = logging.getLogger(__name__)


class CycleError(RuntimeError):
    """Raised when a cycle step fails. The original exception is chained as `__cause__`."""

    def __init__(self, step: str):
        super().__init__(f"The station cycle stopped in its {step} step.")
        self.step = step


def run_station_cycle(
    warehouse: Warehouse,
    pages_df: DataFrame,
    forecasts: DataFrame,
    as_of: datetime,
    on_failure: Callable[[CycleError], None] | None = None,
) -> None:
    """Run the `load`, `rebuild` and `check` steps in order.

    Each batch time in the input is overwritten with the combined rows from all feeds. Data quality failures are
    only recorded in the report. If a step fails, a `CycleError` is passed to `on_failure` (e.g. to send an alert)
    and then raised, skipping later steps. The history is staged once and reused for the marts and the checks.
    """

    @contextmanager
    def track_step(name: str) -> Iterator[None]:
        _log.info("Station cycle: starting the %s step.", name)
        try:
            yield
        except Exception as cause:
            error = CycleError(name)
            error.__cause__ = cause
            _log.error("%s", error)
            if on_failure:
                on_failure(error)
            raise error from cause

    def write_batches(delivery: StationDelivery) -> None:
        replace_batches(
            warehouse, delivery.rows, delivery.rows.select("execution_date")
        )

    with track_step("load"):
        ingest_station_pages(warehouse, pages_df, write_batches)
    with ExitStack() as stack:
        with track_step("rebuild"):
            history = stack.enter_context(packed_history(warehouse.history.read()))
            write_marts(warehouse, history, forecasts)
        with track_step("check"):
            write_quality_report(warehouse, stage_stations(history), as_of)
