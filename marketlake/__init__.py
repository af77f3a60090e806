"""marketlake: Spark-native analytics for marketplace order data.

The library turns raw marketplace landings (orders, buyers, merchants,
products, order lines, payments, reviews and a geolocation feed) into a
typed clean layer, a star schema with KPI tables, money reconciliation,
data-quality checks, chart datasets, point-in-time features and MLlib
models that flag orders likely to receive a bad review.

Every step is a ``DataFrame -> DataFrame`` function so Catalyst can plan
the whole chain; only the I/O helpers, the quality gate and the
orchestrator have side effects.
"""

__version__ = "0.1.0"
