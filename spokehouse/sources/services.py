"""Feed services that execute requests over live HTTP or by replaying recorded responses."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from spokehouse import schemas
from spokehouse.operators.relational import get_shuffle_partitions
from spokehouse.sources.http_client import MAX_RETRIES, RETRY_STATUSES, HttpClient

ATTEMPT = schemas.schema(
    attempt=schemas.INT,
    is_last=schemas.BOOLEAN,
    responded_at=schemas.TIME,
    http_status=schemas.INT,
    body=schemas.TEXT,
)


class FeedService(Protocol):
    """Interface for executing a DataFrame of feed requests."""

    def exchange(self, requests: DataFrame) -> DataFrame:
        """Return one row per request and attempt, with the request columns, the `ATTEMPT` columns and `response_id`.

        Attempts are numbered from 1, and each retry has a higher `response_id`. A request with no response
        produces a single row with attempt 0.
        """


@dataclass(frozen=True)
class RecordedService:
    """Replays the recorded responses for each request, oldest first.

    `responses` contains the request key columns in `keys`, `response_id`, `responded_at`, `http_status` and `body`.
    Retries are resolved on the small metadata columns before the bodies are joined in.
    """

    responses: DataFrame
    keys: Sequence[str]
    retries: int = MAX_RETRIES

    def exchange(self, requests: DataFrame) -> DataFrame:
        request_key = F.struct(*self.keys).alias("request")
        metadata = self.responses.select(
            request_key, "response_id", "responded_at", "http_status"
        ).distinct()
        attempt_window = Window.partitionBy("request").orderBy(
            "responded_at", "response_id"
        )
        attempt = F.col("attempt")
        status = F.col("http_status")
        ranked = metadata.withColumn(
            "attempt", F.row_number().over(attempt_window)
        ).where(attempt <= 1 + self.retries)

        request_window = Window.partitionBy("request")
        first_non_retryable = F.min(
            F.when(~status.isin(*RETRY_STATUSES), attempt)
        ).over(request_window)
        replayed = ranked.withColumn(
            "last", F.coalesce(first_non_retryable, F.max(attempt).over(request_window))
        )
        replayed = replayed.where(attempt <= F.col("last")).withColumn(
            "is_last", attempt == F.col("last")
        )

        attempts = requests.select("*", request_key).join(replayed, "request", "left")
        # Use a sort-merge join: bodies compress so well that Spark could underestimate their size and broadcast them.
        bodies = (
            self.responses.select("response_id", "body")
            .dropDuplicates(["response_id"])
            .hint("merge")
        )
        unmatched = attempts.where(F.isnull("response_id")).fillna(
            {"attempt": 0, "is_last": True}
        )
        results = attempts.join(bodies, "response_id").unionByName(
            unmatched, allowMissingColumns=True
        )
        return results.select(*requests.columns, *ATTEMPT.names, "response_id")


@dataclass(frozen=True)
class HttpService:
    """Sends requests from the executors. `connections` limits the number of concurrent requests."""

    client: HttpClient
    connections: int | None = None

    def exchange(self, requests: DataFrame) -> DataFrame:
        client = self.client
        schema = schemas.schema(requests.schema, ATTEMPT)
        arrow_schema = to_arrow_schema(schema)

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for request in batch.to_pylist():
                    yield pa.RecordBatch.from_pylist(
                        list(client.attempts(request)), arrow_schema
                    )

        responses = requests.repartition(
            self.connections or get_shuffle_partitions(requests)
        ).mapInArrow(send, schema)
        # Put the attempt number in the high bits of the ID so that a retry sorts after the response it replaces.
        attempt_bits = (client.retries + 1).bit_length()
        high_bits = F.shiftleft(F.col("attempt").cast("bigint"), 63 - attempt_bits)
        low_bits = F.shiftrightunsigned(
            F.xxhash64(*requests.columns, "responded_at"), attempt_bits + 1
        )
        return responses.withColumn("response_id", high_bits + low_bits)
