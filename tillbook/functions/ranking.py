"""Exact global ranks and tiles without funnelling rows into one partition.

Spark's ``ntile`` and ``row_number`` over an unpartitioned window move every
row into a single task. Here rows are range-partitioned on the sort key
instead, sorted inside each partition and numbered locally; a tiny table of
per-partition sizes (one row per partition) turns the local numbers into
global ranks. The range-partitioned rows are checkpointed to the shared
checkpoint folder first, because the range bounds are sampled and must not
change between the pass that measures partitions and the pass that numbers
them, and so a lost executor cannot reshuffle them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.session import ensure_checkpoint_dir

# monotonically_increasing_id keeps the partition index in the upper 31 bits
# and the row's position inside the partition in the lower 33 bits.
_LOCAL_POSITION_BITS = 33


def global_row_number(
    df: DataFrame,
    order: list[Column],
    rank_col: str,
    total_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1..n in the total ``order`` (and optionally n itself).

    ``order`` must be a total order (end it with a unique key) for the ranks
    to be reproducible.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # Without an explicit count the width comes from the session and adaptive
    # execution may merge neighbouring ranges of small data; merged ranges stay
    # in order, so partition ids still follow the sort order.
    by_range = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ranged = (
        by_range
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    sizes = ranged.groupBy("_part").agg(F.count("*").alias("_size"))
    # One row per partition, so an unpartitioned window here is cheap and bounded.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias("_total"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _LOCAL_POSITION_BITS)
    out = ranged.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, F.col("_offset") + local + F.lit(1)
    )
    if total_col:
        out = out.withColumnRenamed("_total", total_col)
    return out.drop("_part", "_mid", "_offset", "_total")


def tile_of_rank(rank: Column, total: Column, tiles: int) -> Column:
    """The tile (1..tiles) of a 1-based rank, sized as SQL ``NTILE`` sizes them.

    With q = n div tiles and m = n mod tiles, the first m tiles hold q + 1
    rows and the rest q; fewer rows than tiles give tiles 1..n.
    """
    q = F.floor(total / F.lit(tiles)).cast("long")
    m = (total - q * F.lit(tiles)).cast("long")
    big = m * (q + 1)
    first = F.floor((rank - 1) / (q + 1)) + 1
    rest = m + F.floor((rank - 1 - big) / F.when(q > 0, q)) + 1
    return F.when(rank <= big, first).otherwise(rest).cast("int")
