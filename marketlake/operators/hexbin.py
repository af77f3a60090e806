"""Hexagonal binning of points by column arithmetic (no per-row Python)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hex_cells(df: DataFrame, x: str, y: str, gridsize: int = 70) -> DataFrame:
    """Assign each point to a cell of two offset lattices over the data's extent.

    u = gridsize (x - min x) / (max x - min x), v = floor(gridsize / sqrt 3) (y - min y) / extent.
    Lattice A centres sit on integer points, lattice B on half-integer points;
    a point goes to the nearer centre under dx^2 + 3 dy^2, B winning ties.
    Points that all share a coordinate lie at 0 on that axis.
    The extent comes from scalar subqueries, evaluated once.
    """
    rows = int(gridsize / 3 ** 0.5)
    # the extent is one scalar subquery (a struct), projected once and referenced by field
    extent = df.agg(F.struct(F.min(x).alias("x0"), F.max(x).alias("x1"),
                             F.min(y).alias("y0"), F.max(y).alias("y1"))).scalar()
    staged = df.withColumn("__e", extent)
    u = F.coalesce(F.try_divide(F.lit(float(gridsize)) * (F.col(x) - F.col("__e.x0")), F.col("__e.x1") - F.col("__e.x0")),
                   F.lit(0.0))
    v = F.coalesce(F.try_divide(F.lit(float(rows)) * (F.col(y) - F.col("__e.y0")), F.col("__e.y1") - F.col("__e.y0")),
                   F.lit(0.0))
    staged = staged.withColumns({"__u": u, "__v": v}).drop("__e")
    ia, ja = F.round("__u"), F.round("__v")
    ib, jb = F.floor("__u"), F.floor("__v")
    da = F.pow(F.col("__u") - ia, 2) + 3 * F.pow(F.col("__v") - ja, 2)
    db = F.pow(F.col("__u") - (ib + 0.5), 2) + 3 * F.pow(F.col("__v") - (jb + 0.5), 2)
    use_a = da < db
    return staged.withColumns({
        "lattice": F.when(use_a, F.lit("A")).otherwise(F.lit("B")),
        "i": F.when(use_a, ia).otherwise(ib).cast("int"),
        "j": F.when(use_a, ja).otherwise(jb).cast("int"),
    }).drop("__u", "__v")
