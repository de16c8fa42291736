"""A stored log delivered again as files, in the order in which its rows arrived."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deliveries(log: DataFrame, order_by: str, folder: str, n: int) -> Iterator[int]:
    """Add ``log`` to ``folder`` in up to ``n`` deliveries of about equal size,
    yielding after each one so that a stream can take it in.

    No row comes after one with a greater ``order_by``, and equal ones come
    together.  Rows without a value come first.  An empty log is one delivery."""
    cuts = log.agg(F.percentile_approx(order_by, [i / n for i in range(1, n)])).first()[0] if n > 1 else None
    bounds = [None, *sorted(set(cuts or [])), None]
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        part = log
        if high is not None:
            part = part.where((F.col(order_by) <= F.lit(high)) | (F.col(order_by).isNull() if low is None else F.lit(False)))
        if low is not None:
            part = part.where(F.col(order_by) > F.lit(low))
        part.write.mode("append").parquet(folder)
        yield i
