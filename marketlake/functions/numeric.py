"""Arithmetic helpers: zero-safe ratios, smoothing, bands and distances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Right-closed upper edges of the delivery-delay bands 1 to 6; band 7 is above.
DELAY_BAND_EDGES = (-7, -1, 0, 3, 7, 14)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(a, b, scale: int | None = None) -> Column:
    """a / b as a double, NULL when b is 0 or NULL; optionally rounded half up."""
    ratio = F.try_divide(_col(a).cast("double"), _col(b).cast("double"))
    return F.round(ratio, scale) if scale is not None else ratio


def smoothed_rate(hits, n, prior, weight: float) -> Column:
    """(hits + weight * prior) / (n + weight): a rate shrunk toward ``prior``."""
    return (_col(hits) + F.lit(weight) * _col(prior)) / (_col(n) + F.lit(weight))


def cut(c, edges: Sequence[float]) -> Column:
    """Right-closed band number 1..len(edges)+1 of a value; NULL stays NULL."""
    col = _col(c)
    expr = F.when(col.isNull(), F.lit(None).cast("int"))
    for i, edge in enumerate(edges, start=1):
        expr = expr.when(col <= F.lit(edge), F.lit(i))
    return expr.otherwise(F.lit(len(edges) + 1))


def delay_band(c) -> Column:
    """Delivery-delay band 1 (a week or more early) to 7 (15 days or more late)."""
    return cut(c, DELAY_BAND_EDGES)


def haversine_km(lat1, lng1, lat2, lng2, places: int = 1) -> Column:
    """Great-circle distance on a sphere of radius 6371 km, NULL if a position is missing.

    The ``asin`` argument is clamped to 1 with ``when`` (``least`` would turn
    NULL into 1).
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlng = F.radians(_col(lng2)) - F.radians(_col(lng1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    root = F.sqrt(a)
    clamped = F.when(root > 1, F.lit(1.0)).otherwise(root)
    return F.round(2 * EARTH_RADIUS_KM * F.asin(clamped), places)
