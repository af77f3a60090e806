"""Share the comparison of a large group's rows among tasks, block against block."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_blocks(rows: DataFrame, group: str, item: str, share: DataFrame) -> DataFrame:
    """Add ``low``, ``high``, ``own`` and ``home``, repeating rows of groups that have several blocks.

    ``share`` has ``group`` and its number of ``blocks`` where that is above
    one. Rows of equal (group, low, high) belong in one task; every pair of rows
    of a group meets in at least one. Rows of one block (``own``) meet several
    times: count such a pair where ``home`` is true, which holds in one task.
    """
    several = F.col("blocks").isNotNull()
    own = F.when(several, F.pmod(F.xxhash64(item), "blocks")).otherwise(0).cast("int")
    other = F.explode(F.when(several, F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != F.col("own")))
                      .otherwise(F.array(F.lit(0))))
    return (rows.join(share, group, "left").withColumn("own", own).withColumn("other", other)
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other"),
                          "home": ~several | (F.col("other") == (F.col("own") + 1) % F.col("blocks"))})
            .drop("blocks", "other"))
