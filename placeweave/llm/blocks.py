"""Comparing and looking up the members of groups without bringing a large group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bound of the keys that a lookup broadcasts.
HOT_KEYS = 10_000


def in_block_pairs(members: DataFrame, key: str, item: str, size: int) -> DataFrame:
    """``members`` with ``own, low, high``: a task ``(key, low, high)`` compares two blocks.

    Groups of up to ``size`` rows are one block and one task.  Larger groups are cut
    into blocks of about that size, and each member goes to every task that compares
    its block ``own`` with another, so any two members meet in some task.
    """
    counts = members.groupBy(key).agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    return (
        members.join(counts, key)
        .withColumn("own", F.pmod(F.xxhash64(item), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("blocks", "other")
    )


def spread_lookup(rows: DataFrame, table: DataFrame, keys: list[str], uses: str, hot: int = HOT_KEYS) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per key and, in ``uses``, how many ``rows`` have it.

    Fewer than ``hot`` keys can each hold more than one in ``hot`` of the rows.  Those
    keys are broadcast, so their rows stay where they are; all others are shuffled.
    Both inputs are read twice and should be stored.  ``uses`` is left out of the result.
    """
    total = table.agg(F.sum(uses)).first()[0] or 0
    often = F.col(uses) * hot > F.lit(total)
    common = F.broadcast(table.where(often).drop(uses))
    rare = rows.join(F.broadcast(table.where(often).select(*keys)), keys, "left_anti")
    return rows.join(common, keys).unionByName(rare.join(table.where(~often).drop(uses), keys))
