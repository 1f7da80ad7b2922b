"""Uniform shuffle of a table into shards whose sizes differ by one row at most.

Rows are dealt by hash to cells. How many rows each cell sends to each shard is
drawn exactly as a full shuffle would leave it: one multivariate hypergeometric draw
per cell from the room left in the shards. Within its cell every row takes a random place, which
decides its shard. Places are worked out on hashes alone, and only the last hash that each cell sends to each
shard is passed on, so whole rows move once: to their shard, which orders them randomly once
more. Only the table of counts (cells x shards) is on the driver, and neither step sorts
more than one cell or one piece of a shard in a task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covergrid.session import cut_lineage

#: Rows of a cell, and of a piece of a shard, on average at most.
CELL_ROWS = 100_000


def communication_matrix(cells: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each cell sends to each shard; column sums differ by one at most."""
    total = sum(cells)
    room = np.array([total // shards + (k < total % shards) for k in range(shards)], np.int64)
    random = np.random.default_rng(seed)
    sent = np.zeros((len(cells), shards), np.int64)
    for k, rows in enumerate(cells):
        sent[k] = random.multivariate_hypergeometric(room, rows, method="marginals")
        room -= sent[k]
    return sent


def shuffle_to_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, without gaps).

    All columns are kept, whatever they hold; the names ``shard`` and ``slot`` are replaced. The same
    rows and seed give the same shuffle, in whatever order or files the rows come; only rows that are
    equal in every column may trade places.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    whole = F.struct(*[F.col(f"`{c}`") for c in columns])
    packed = cut_lineage(rows.select(whole.alias("row")).withColumn("first", F.xxhash64(F.lit(seed), "row"))
                         .withColumn("second", F.xxhash64(F.lit(seed + 1), "row"))
                         .withColumn("key", F.struct("second", "first", F.monotonically_increasing_id().alias("copy"))))
    count = packed.count()
    number = max(-(-count // CELL_ROWS), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    packed = packed.withColumn("cell", F.pmod("first", F.lit(number)).cast("int"))
    sizes = {r["cell"]: r["count"] for r in packed.groupBy("cell").count().collect()}
    sent = communication_matrix([sizes.get(k, 0) for k in range(number)], shards, seed)
    bounds = packed.sparkSession.createDataFrame(
        [(k, [int(x) for x in np.cumsum(row)]) for k, row in enumerate(sent)], "cell int, bounds array<long>")
    place = F.row_number().over(Window.partitionBy("cell").orderBy("key"))
    last = (packed.select("cell", "key").withColumn("place", place).join(F.broadcast(bounds), "cell")
            .select("cell", "key", F.explode(F.filter("bounds", lambda b: b == F.col("place"))))
            .groupBy("cell").agg(F.collect_list("key").alias("last")))
    ends = cut_lineage(bounds.join(last, "cell").select("cell", F.size(F.filter("bounds", lambda b: b == 0)).alias("unused"), "last"))
    dealt = (packed.join(F.broadcast(ends), "cell")
             .withColumn("shard", F.col("unused") + F.size(F.filter("last", lambda key: key < F.col("key"))))
             .withColumn("piece", F.pmod(F.xxhash64("first", "second"), F.lit(-(-number // shards))).cast("int"))
             .select("row", "shard", "piece", F.xxhash64("second", F.lit(seed)).alias("third")))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("shard", "piece").count()
              .select("shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    inside = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("third"))
    return (dealt.withColumn("inside", inside).join(F.broadcast(starts), ["shard", "piece"])
            .select(*[F.col("row")[c].alias(c) for c in columns], "shard",
                    (F.col("start") + F.col("inside") - 1).alias("slot")))
