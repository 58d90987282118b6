"""Row positions and bounded blocks along each series.

Look-backs in this project count rows, not time, so operators need each
bar's position in its series. A window over a whole series would put the
whole series in one task; a hot series may hold a large share of all rows.
Instead:

* ``with_positions`` numbers rows in two levels: row counts per (series,
  bucket) give each bucket's offset through a running sum over the small
  summary, and ``row_number`` runs only inside a bucket.
* ``with_blocks`` cuts positions into fixed-size blocks and copies the few
  neighbouring rows each block needs (its halo), so sliding windows run per
  (series, block) and stay exact at block edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxloom import SERIES
from fxloom.session import materialize

BLOCK = "_block"
HALO = "_halo"
SERIES_ROWS = "_series_rows"

# Rows per block. Any value above the longest look-back gives the same
# results. A Python worker holds one block at a time, so its memory follows
# this number and not the length of a series; the halo share stays below 1 %.
DEFAULT_BLOCK_ROWS = 20_000


def with_positions(df: DataFrame, order: str = "timestamp", bucket: Column | None = None,
                   position: str = "position", keys: tuple[str, ...] = SERIES,
                   keep_input: bool = True) -> DataFrame:
    """Add the 0-based position of each row in its series by ``order``, and the series length.

    ``bucket`` must be monotone in ``order`` (default: the calendar day of the
    timestamp), so that every bucket covers a contiguous run of positions.
    The input feeds both the bucket counts and the ranking; with
    ``keep_input`` it is persisted once so its upstream (a scan and a
    deduplicating shuffle of the bars) runs once. Pass False when ``df`` is
    already persisted.
    """
    bucket = F.to_date(order) if bucket is None else bucket
    rows = df.withColumn("_pbucket", bucket)
    if keep_input:
        rows = materialize(rows)
    counts = rows.groupBy(*keys, "_pbucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*keys).orderBy("_pbucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, "_pbucket",
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*keys)).alias(SERIES_ROWS))
    inside = Window.partitionBy(*keys, "_pbucket").orderBy(order)
    ranked = rows.withColumn("_rank", F.row_number().over(inside) - 1)
    return (ranked.join(offsets, [*keys, "_pbucket"])
            .withColumn(position, (F.col("_offset") + F.col("_rank")).cast("long"))
            .drop("_pbucket", "_offset", "_rank"))


def with_blocks(df: DataFrame, position: str = "position", block_rows: int = DEFAULT_BLOCK_ROWS,
                behind: int = 0, ahead: int = 0) -> DataFrame:
    """Assign each row to block ``position // block_rows`` and add halo copies.

    A row also goes, flagged ``_halo``, to the next block when it is among the
    last ``behind`` rows of its block, and to the previous block when it is
    among the first ``ahead`` rows. Windows partitioned by (series, ``_block``)
    then see every neighbour they need; callers drop halo rows afterwards.
    Needs the series length column from ``with_positions``.
    """
    if behind > block_rows or ahead > block_rows:
        raise ValueError("halo larger than a block")
    pos = F.col(position)
    blk = F.floor(pos / F.lit(block_rows)).cast("long")
    offset = pos - blk * F.lit(block_rows)
    has_next = (blk + 1) * F.lit(block_rows) < F.col(SERIES_ROWS)
    copies = F.array_compact(F.array(
        F.struct(blk.alias(BLOCK), F.lit(False).alias(HALO)),
        F.when((offset >= F.lit(block_rows - behind)) & has_next,
               F.struct((blk + 1).alias(BLOCK), F.lit(True).alias(HALO))),
        F.when((offset < F.lit(ahead)) & (blk > 0),
               F.struct((blk - 1).alias(BLOCK), F.lit(True).alias(HALO))),
    ))
    return (df.withColumn("_copy", F.explode(copies))
            .select(*df.columns, F.col("_copy").getField(BLOCK).alias(BLOCK),
                    F.col("_copy").getField(HALO).alias(HALO)))


def block_window(position: str = "position", keys: tuple[str, ...] = SERIES) -> Window:
    """Window over a series block in position order (use with ``with_blocks``)."""
    return Window.partitionBy(*keys, BLOCK).orderBy(position)


def newest_rows(df: DataFrame, n: int, position: str = "position") -> DataFrame:
    """The last ``n`` rows of each series; needs the series length from ``with_positions``."""
    return df.filter(F.col(position) >= F.col(SERIES_ROWS) - n)


def chronological_split(df: DataFrame, fraction: float = 0.2, position: str = "position",
                        label: str = "split") -> DataFrame:
    """The last ceil(fraction * n) rows of each series are 'validation', the rest 'train'.

    Needs ``position`` and the series length from ``with_positions``.
    """
    n = F.col(SERIES_ROWS)
    first_val = n - F.ceil(n * F.lit(fraction))
    return df.withColumn(label, F.when(F.col(position) >= first_val, "validation").otherwise("train"))
