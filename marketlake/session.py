"""Session helpers: settings the jobs rely on and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Settings every job assumes: zone-free business times, AQE for runtime
# re-planning (partition coalescing and skew-join splitting) and Arrow for
# the few pandas-batched steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Used only where neither spark-submit nor the caller names a value.
LOCAL_DEFAULTS = {
    "spark.master": "local[*]",
    "spark.app.name": "marketlake",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.sql.shuffle.partitions": "8",
}

_local_dirs: dict[str, str] = {}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  driver_memory: str | None = None, **conf) -> SparkSession:
    """Create (or reuse) a session configured for the library.

    Settings given to spark-submit are kept; arguments override them. Run
    without either, this gives a small local session.
    """
    submitted = dict(SparkConf().getAll())
    settings = dict(RECOMMENDED_CONF)
    settings.update({k: v for k, v in LOCAL_DEFAULTS.items()
                     if "spark.master" not in submitted or k == "spark.app.name"})
    settings.update(submitted)
    named = {"spark.master": master, "spark.sql.shuffle.partitions": shuffle_partitions,
             "spark.driver.memory": driver_memory, **conf}
    settings.update({k: str(v) for k, v in named.items() if v is not None})
    return SparkSession.builder.config(map=settings).getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, named in ``spark.checkpoint.dir``.

    The configured folder itself is used, so tables, stream progress and
    histories are found again by later sessions. A local session without the
    setting gets a temporary folder; a cluster without it is an error, since
    its machines share no local folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = _local_dirs.setdefault(sc.applicationId, "") or tempfile.mkdtemp(prefix="marketlake-")
        _local_dirs[sc.applicationId] = configured
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A named sub-folder of the shared folder, for tables a job writes."""
    return f"{shared_dir(spark)}/{name}"
