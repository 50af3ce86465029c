"""Gap-free consecutive numbering of a large table without a global window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead rows are cut into fixed-width buckets of the (unique, non-null)
ordering key; each bucket is numbered locally, and bucket offsets come from a
running sum over the per-bucket counts, a table with one row per non-empty
bucket.  Since keys are unique, a bucket holds at most ``width`` rows, which
bounds the work of each numbering task.  Sparse keys can leave about one row per
bucket, so the running sum works the same way, in blocks of buckets.  64-bit keys
have at most four million blocks, of as many buckets each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20
BLOCK = 1 << 22


def _rows_before(counts: DataFrame) -> DataFrame:
    """``_offset`` of each ``_bucket``: the sum of ``_n`` over all smaller buckets."""
    counts = counts.withColumn("_block", F.floor(F.col("_bucket") / F.lit(BLOCK)))
    blocks = counts.groupBy("_block").agg(F.sum("_n").alias("_sum"))

    def running(n: str, rows: Window) -> Column:
        return F.sum(n).over(rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col(n)

    starts = blocks.select("_block", running("_sum", Window.orderBy("_block")).alias("_start"))
    within = running("_n", Window.partitionBy("_block").orderBy("_bucket"))
    return counts.join(starts, "_block").select("_bucket", (F.col("_start") + within).alias("_offset"))


def consecutive_numbers(
    df: DataFrame,
    order_col: str,
    out_col: str,
    start: int | Column = 1,
    width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out_col`` = start, start+1, ... in ascending ``order_col`` order.

    ``start`` may be a literal or a column (for instance one taken from a
    one-row table joined in beforehand).
    """
    bucket = F.floor(F.col(order_col) / F.lit(width)).alias("_bucket")
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _rows_before(counts)
    local = Window.partitionBy("_bucket").orderBy(order_col)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(offsets, "_bucket")
        .withColumn(out_col, (start_col + F.col("_offset") + F.row_number().over(local) - 1).cast("long"))
        .drop("_bucket", "_offset")
    )
