"""Row-position windows over long series without one task per series.

Lags, rolling means and labels count rows within a series. A plain window
``partitionBy(series)`` puts a whole series in one task, which fails when one
series holds a large share of the table. Here each row first gets its position
in its series from per-day counts (an aggregation plus a small running sum over
days), then the series is cut into blocks of ``block_rows`` positions. Each
block also receives copies of the few neighbouring rows it needs (a halo of
``behind`` rows before and ``ahead`` rows after), the window runs per
(series, block), and only each block's own rows are kept. Task size is then
bounded by ``block_rows + behind + ahead`` whatever the series length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.calendar import reading_date

POS = "_pos"
SIZE = "_size"
BLOCK = "_block"
HOME = "_home"
DEFAULT_BLOCK_ROWS = 4096


def with_positions(df: DataFrame, keys: list[str], time: str, with_size: bool = False) -> DataFrame:
    """Add ``_pos``: 1-based position of each row in its series, ordered by ``time``.

    Rows must be unique per (keys, time). The per-series work is a running sum
    over per-day counts (one row per series-day), so no task sees a whole series.
    ``with_size=True`` also adds ``_size``, the series' row count, from the same
    small table, so no per-series join is needed for it.
    """
    day = "_day"
    dated = df.withColumn(day, reading_date(time))
    counts = dated.groupBy(*keys, day).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    cols = [*keys, day, (F.sum("_n").over(running) - F.col("_n")).alias("_offset")]
    if with_size:
        cols.append(F.sum("_n").over(Window.partitionBy(*keys)).alias(SIZE))
    offsets = counts.select(*cols)
    within = Window.partitionBy(*keys, day).orderBy(time)
    return (
        dated.join(offsets, [*keys, day])
        .withColumn(POS, F.col("_offset") + F.row_number().over(within))
        .drop("_offset", day)
    )


def blocked_window(
    df: DataFrame,
    keys: list[str],
    behind: int,
    ahead: int,
    compute: Callable[[Window], dict[str, Column]],
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Evaluate row-frame window columns over positioned rows, block by block.

    ``compute(w)`` returns new columns built on ``w``, a window ordered by
    position within one (series, block). Results equal the same expressions
    over ``partitionBy(keys).orderBy(_pos)`` as long as no frame reaches more
    than ``behind`` rows back or ``ahead`` rows forward.
    """
    if block_rows < max(behind, ahead, 1):
        raise ValueError("block_rows must cover the halo")
    pos0 = F.col(POS) - F.lit(1)
    block = F.floor(pos0 / F.lit(block_rows)).cast("long")
    offset = F.pmod(pos0, F.lit(block_rows))
    home = F.struct(block.alias("b"), F.lit(True).alias("h"))
    copies = [home]
    if behind > 0:
        copies.append(F.when(offset >= F.lit(block_rows - behind), F.struct((block + 1).alias("b"), F.lit(False).alias("h"))))
    if ahead > 0:
        copies.append(F.when((offset < F.lit(ahead)) & (block > 0), F.struct((block - 1).alias("b"), F.lit(False).alias("h"))))
    spread = df.withColumn("_copy", F.explode(F.filter(F.array(*copies), lambda c: c.isNotNull()))).withColumns(
        {BLOCK: F.col("_copy.b"), HOME: F.col("_copy.h")}
    ).drop("_copy")
    w = Window.partitionBy(*keys, BLOCK).orderBy(POS)
    return spread.withColumns(compute(w)).filter(F.col(HOME)).drop(BLOCK, HOME)
