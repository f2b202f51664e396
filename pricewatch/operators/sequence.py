"""Previous-row lookups over per-key ordered sequences, split for hot keys.

A price history is a sequence of sightings per product ordered by
``(observed_at, seq)``; a dialog log is a sequence of events per user ordered
by ``seq``. Questions such as "the previous price" or "the title run this
sighting belongs to" need the rows before each row of the same key.

A plain window partitioned by the key sends every row of a key to one task,
and one product (or user) may hold a large share of all rows. Here every key
is cut into ordered chunks of fixed width (of time or of sequence numbers).
Each chunk is windowed on its own, in parallel, and the value carried in from
earlier chunks comes from a table with one row per key and chunk. The result
is that of the plain window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Chunk width for columns in epoch microseconds. A product seen every six hours
# has 28 rows a week, so the carry table is a small part of the history.
WEEK = 7 * 24 * 3_600_000_000


def scan_previous(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  chunk_on: Column, values: Mapping[str, Column], out: str = "_prev",
                  marker: Column | None = None, inclusive: bool = False,
                  chunk_width: int = WEEK, tasks: int | None = None) -> DataFrame:
    """Add struct column ``out``: ``values`` of the last marked row before each row.

    Rows are ordered per key by ``order_by``. With no ``marker`` every row is
    marked; with ``inclusive`` the row itself counts. ``chunk_on`` is a
    numeric column rising with the order (epoch microseconds of the time, or
    the sequence number); a chunk spans ``chunk_width`` of its units. Rows with
    a null key form one chunk. With ``tasks`` the chunks are dealt out to so
    many tasks (see ``tasks_for``).
    """
    value_struct = F.struct(*[c.alias(n) for n, c in values.items()])
    order_struct = F.struct(*[F.col(c) for c in order_by])
    marked = value_struct if marker is None else F.when(marker, value_struct)

    keyed = reduce(lambda x, y: x & y, [F.col(k).isNotNull() for k in keys])
    d = df.withColumn("_chunk", F.when(keyed, F.floor(chunk_on / F.lit(chunk_width))).otherwise(0))
    if tasks is not None:
        d = d.repartition(tasks, *keys, "_chunk")
    d = d.withColumn("_marked", marked)

    w = Window.partitionBy(*keys, "_chunk").orderBy(*[F.col(c) for c in order_by])
    if marker is None and not inclusive:
        within = F.lag("_marked").over(w)
    else:
        upper = Window.currentRow if inclusive else -1
        within = F.last("_marked", ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, upper))

    # The last marked row of each chunk, then the last one of all earlier chunks.
    # Partial sums of it cross the shuffle, not the rows.
    summary = d.groupBy(*keys, "_chunk").agg(
        F.max_by("_marked", F.when(F.col("_marked").isNotNull(), order_struct)).alias("_chunk_last"))
    wc = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_chunk",
                           F.last("_chunk_last", ignorenulls=True).over(wc).alias("_carry"))
    return (d.withColumn("_within", within).join(carry, [*keys, "_chunk"], "left")
            .withColumn(out, F.coalesce(F.col("_within"), F.col("_carry")))
            .select(*df.columns, out))
