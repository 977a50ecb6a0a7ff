"""FIFO allocation of supply to demand, without sorting either side in a single task.

Each queue member covers a range of the queue's cumulative sum. The amount allocated between two members
is the overlap of their ranges, found with an equi-join on fixed-size blocks of that sum.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.operators.relational import repeat_rows
from spokehouse.scratch import materialize

_BLOCK_SIZE = 16


def allocate_fifo(supply: DataFrame, demand: DataFrame) -> DataFrame:
    """Return the amount allocated from each `giver` to each `taker` per `queue`, in FIFO order.

    Both inputs have a `queue`, a `member` sort key that is unique within the queue, and a positive `amount`.
    """
    supply_ranges = _ranges_by_block(supply).toDF(
        "queue", "block", "giver", "given_from", "given_to"
    )
    demand_ranges = _ranges_by_block(demand).toDF(
        "queue", "block", "taker", "taken_from", "taken_to"
    )
    start = F.greatest("given_from", "taken_from")
    end = F.least("given_to", "taken_to")
    starts_in_block = F.floor(start / _BLOCK_SIZE) == F.col("block")
    overlaps = supply_ranges.join(demand_ranges, ["queue", "block"]).filter(
        (start < end) & starts_in_block
    )
    return overlaps.select("queue", "giver", "taker", (end - start).alias("amount"))


def _ranges_by_block(members: DataFrame) -> DataFrame:
    """Return each member's cumulative range, with one row per block it overlaps."""
    partitioned = materialize(
        members.repartitionByRange("queue", "member").withColumn(
            "part", F.spark_partition_id()
        )
    )
    partition_totals = partitioned.groupBy("queue", "part").agg(
        F.sum("amount").alias("total")
    )
    preceding_total = F.sum("total").over(
        Window.partitionBy("queue").orderBy("part")
    ) - F.col("total")
    offsets = partition_totals.select("queue", "part", preceding_total.alias("offset"))

    start = F.col("end") - F.col("amount")
    end = F.col("end")
    partition_cumsum = F.sum("amount").over(
        Window.partitionBy("queue", "part").orderBy("member")
    )
    ranges = partitioned.join(offsets, ["queue", "part"]).withColumn(
        "end", F.col("offset") + partition_cumsum
    )
    first_block = F.floor(start / _BLOCK_SIZE)
    last_block = F.floor((end - 1) / _BLOCK_SIZE)
    blocks = repeat_rows(ranges, last_block - first_block + 1, "nth")
    return blocks.select("queue", first_block + F.col("nth") - 1, "member", start, end)
