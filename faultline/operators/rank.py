"""Global dense 1..N ranking without a single-partition window.

`row_number()` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the sort keys and sorted inside each
partition; the position inside a partition comes from
`monotonically_increasing_id` (partition index in the high bits, record
number in the low 33 bits). The per-partition row counts (one row per
partition, a bounded list) give each partition's offset. The partitioned
result is checkpointed before offsets are taken so both steps see the same
partition boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import materialize


def global_rank(df: DataFrame, order: list[Column], rank_col: str, partitions: int | None = None,
                rank_type: str = "int") -> DataFrame:
    """Add `rank_col` = 1-based position of each row in `order` (a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    local_bits = (1 << 33) - 1
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = materialize(ranged.select("*", F.shiftright("_mid", 33).alias("_part"),
                                       F.col("_mid").bitwiseAND(F.lit(local_bits)).alias("_pos"))
                         .drop("_mid"))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: a cumulative sum over this bounded list is cheap
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, (F.col("_off") + F.col("_pos") + F.lit(1)).cast(rank_type))
            .drop("_part", "_pos", "_off"))
