"""Running aggregates in arrival order that stay parallel under heavy skew.

A running count per word, a running maximum over all rows (a watermark) or the
latest value per key are prefix scans.  Written as one analytic window
``partitionBy(key).orderBy(seq)`` they put a whole key, or the whole table when
there is no key, into a single task.  Here the order column is cut into
contiguous *blocks* of about equally many rows:

1. inside each ``(key, block)`` a window computes the running value;
2. a grouped aggregate, partial on the map side, summarises each
   ``(key, block)``;
3. a window over that small summary carries the value of all earlier blocks;
4. the carry is joined back on ``(key, block)`` and combined.

Step 1 and the join share the ``(key, block)`` hash partitioning, so the big
side is shuffled once; the carry is small (one row per key and block).  The
number of blocks follows the number of rows, and adaptive execution broadcasts
the carry when its real size allows it.  A key holding a third of all rows is
spread over every block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BLOCK = 2_000_000


@dataclass(frozen=True)
class Blocks:
    """Contiguous ranges of a numeric order column, each from one of ``borders`` to the next, with about ``rows`` rows."""

    borders: tuple[float, ...] = ()
    rows: int = DEFAULT_ROWS_PER_BLOCK

    @property
    def count(self) -> int:
        return len(self.borders) + 1

    def number(self, df: DataFrame, order: Column, name: str) -> DataFrame:
        """Add ``name``, the number of the block that ``order`` falls in (a null: the first).

        Without borders, rows are cut at 0: a constant number would turn the join
        of what earlier blocks carry into a cartesian product.
        """
        lowest = float("-inf")
        splits = [lowest, *(self.borders or (0.0,)), float("inf")]
        df = df.withColumn(f"{name}_order", F.coalesce(order.cast("double"), F.lit(lowest)))
        numbered = Bucketizer(splits=splits, inputCol=f"{name}_order", outputCol=name).transform(df)
        return numbered.withColumn(name, F.col(name).cast("int")).drop(f"{name}_order")

    def busy(self, df: DataFrame, key: str) -> Column | None:
        """Whether a row's ``key`` has more rows in ``df`` than a block, so that it must be split; None if no key has."""
        if not self.borders:
            return None
        sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > self.rows)
        found = [r[0] for r in sizes.where(F.col(key).isNotNull()).select(key).collect()]  # at most as many as there are blocks
        return F.coalesce(F.col(key).isin(found), F.lit(False)) if found else None


def plan_blocks(
    source: DataFrame,
    order: Column,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> Blocks:
    """Choose blocks of about ``rows_per_block`` rows from a quantile sketch of ``order``.

    Borders follow the rows, so a burst is cut into many blocks and a stray value
    far away changes nothing; only rows with the very same value stay together.
    One number per block reaches the driver.  ``source`` should be the cheapest
    frame that carries the order column, usually the input table itself.
    """
    n = source.agg(F.count(order)).first()[0]
    count = math.ceil(n / max(1, rows_per_block))
    if count < 2:
        return Blocks()
    shares = [i / count for i in range(1, count)]
    found = source.agg(F.percentile_approx(order.cast("double"), shares, max(10_000, 10 * count))).first()[0]
    return Blocks(tuple(sorted(set(found))), rows_per_block)


@dataclass(frozen=True)
class Scan:
    """One running aggregate: ``kind`` is ``sum``, ``max``, ``last`` or ``next``.

    ``last`` is the latest non-null ``value`` in scan order.  ``inclusive``
    says whether the current row is part of its own running value.  ``next`` is
    the ``value`` of the row after, which must not be null; the last row has none.
    """

    out: str
    kind: str
    value: Column
    inclusive: bool = True


BLOCK = _BLK = "_blk"  # the column with the block of a row


def prefix_scan(
    df: DataFrame,
    scans: Sequence[Scan],
    order: Sequence[str],
    blocks: Blocks,
    block_order: Column,
    keys: Sequence[str] = (),
    backwards: bool = False,
    split: Column | bool | None = True,
) -> DataFrame:
    """Add one column per :class:`Scan` with its running value in ``order``.

    ``block_order`` is a numeric expression that never decreases along
    ``order`` (normally the first order column); ``blocks`` cuts it into ranges.
    ``backwards`` runs from the last row to the first, so ``last`` is the next
    value in ``order``.

    By default all keys are split.  With ``split`` only those for which it holds
    are (None: none), as :meth:`Blocks.busy` tells.  They are few, so what their
    blocks carry is broadcast.  Rows then keep their block in the column
    ``BLOCK``, and a later scan over finer keys finds them where they are, without
    a shuffle.
    """
    keys = list(keys)
    order_cols = [F.col(c) for c in order]
    along = (lambda c: F.col(c).desc()) if backwards else F.col
    if split is True:
        df = blocks.number(df, block_order, _BLK)
    elif _BLK not in df.columns:
        df = df.withColumn(_BLK, F.lit(-1)) if split is None else blocks.number(df, block_order, _BLK).withColumn(_BLK, F.when(split, F.col(_BLK)).otherwise(-1))
    part = keys + [_BLK]
    in_order = Window.partitionBy(*part).orderBy(*map(along, order))
    w_inc = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_exc = in_order.rowsBetween(Window.unboundedPreceding, -1)

    # Values are taken from the rows as they are: a copy in a column of its own would be shuffled too.
    within = df
    for s in scans:
        w, v = w_inc if s.inclusive else w_exc, s.value
        if s.kind == "sum":
            expr = F.sum(v).over(w)
        elif s.kind == "max":
            expr = F.max(v).over(w)
        elif s.kind == "last":
            expr = F.last(v, ignorenulls=True).over(w)
        elif s.kind == "next":
            expr = F.lead(v).over(in_order)
        else:
            raise ValueError(f"unknown scan kind {s.kind}")
        within = within.withColumn(f"_in_{s.out}", expr)

    if split is None:
        return within.withColumnsRenamed({f"_in_{s.out}": s.out for s in scans})

    order_struct = F.struct(*order_cols)
    oldest_by, newest_by = (F.max_by, F.min_by) if backwards else (F.min_by, F.max_by)
    summary_aggs = []
    for s in scans:
        v = s.value
        if s.kind == "sum":
            summary_aggs.append(F.sum(v).alias(f"_bk_{s.out}"))
        elif s.kind == "max":
            summary_aggs.append(F.max(v).alias(f"_bk_{s.out}"))
        elif s.kind == "next":
            summary_aggs.append(oldest_by(v, order_struct).alias(f"_bk_{s.out}"))
        else:
            summary_aggs.append(newest_by(v, F.when(v.isNotNull(), order_struct)).alias(f"_bk_{s.out}"))
    # The summary aggregates the input with map-side partial aggregation, so
    # it shuffles one row per (key, block) and task.  A shuffle upstream of the
    # input is shared with the window branch through exchange reuse at run
    # time; only map-side work upstream (a scan, a parse) runs twice.
    summary = (df if split is True else df.where(split)).groupBy(*part).agg(*summary_aggs)

    w_blocks = Window.partitionBy(*keys).orderBy(along(_BLK))
    w_prev = w_blocks.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for s in scans:
        b = F.col(f"_bk_{s.out}")
        if s.kind == "sum":
            c = F.sum(b).over(w_prev)
        elif s.kind == "max":
            c = F.max(b).over(w_prev)
        elif s.kind == "next":
            c = F.lead(b).over(w_blocks)
        else:
            c = F.last(b, ignorenulls=True).over(w_prev)
        carry_cols.append(c.alias(f"_cy_{s.out}"))
    carry = summary.select(*part, *carry_cols)

    out = within.join(carry if split is True else F.broadcast(carry), on=part, how="left")
    for s in scans:
        inside, prev = F.col(f"_in_{s.out}"), F.col(f"_cy_{s.out}")
        if s.kind == "sum":
            res = F.coalesce(inside, F.lit(0)) + F.coalesce(prev, F.lit(0))
        elif s.kind == "max":
            res = F.greatest(inside, prev)
        else:
            res = F.coalesce(inside, prev)
        out = out.withColumn(s.out, res)
    drop = [_BLK] * (split is True) + [f"_in_{s.out}" for s in scans] + [f"_cy_{s.out}" for s in scans]
    return out.drop(*drop)
