"""The scheduled refresh: ingest, clean, star schema and gate, then models and insights.

Tasks run in order. A task that raises is 'failed' and every later task is
'skipped'; the modelling and insight tasks only run after a passed gate.
Each finished task leaves a marker keyed by a fingerprint of the landing
files, so a run that was stopped and started again skips finished tasks
and repeats only the unfinished ones.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources.landing import LANDING_TABLES, landing_path
from marketlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TASKS = ("ingest_raw_layer", "build_clean_layer", "build_star_schema", "quality_gate",
         "bad_review_model", "feature_ablation_study", "insight_datasets")


def sources_fingerprint(spark: SparkSession, source_dir: str, kind: str = "parquet") -> str:
    """Hash of the landing files' paths, sizes and modification times; ``kind`` is their extension."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in LANDING_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(landing_path(source_dir, name, kind))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            parts.append(f"{name}:missing")
            continue
        for status in fs.listStatus(path):
            parts.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()[:16]


def _marker(warehouse: Warehouse, fingerprint: str, task: str) -> tuple[str, str]:
    return "_tasks", f"{fingerprint}/{task}"


def run_tasks(
    spark: SparkSession,
    tasks: Sequence[tuple[str, Callable[[], object]]],
    warehouse: Warehouse,
    fingerprint: str,
) -> DataFrame:
    """Run tasks in order with skip-on-failure and restart markers; report each task's status."""
    statuses = []
    blocked = False
    for name, task in tasks:
        layer, marker = _marker(warehouse, fingerprint, name)
        if blocked:
            statuses.append((name, "skipped"))
            continue
        if warehouse.exists(layer, marker):
            statuses.append((name, "succeeded"))
            continue
        try:
            result = task()
            if isinstance(result, DataFrame):
                result.collect()
        except Exception:
            log.exception("task %s failed", name)
            statuses.append((name, "failed"))
            blocked = True
            continue
        spark.createDataFrame([(name,)], "task string").coalesce(1).write.mode("overwrite").parquet(
            warehouse.path(layer, marker))
        statuses.append((name, "succeeded"))
    return spark.createDataFrame(statuses, "task string, status string")
