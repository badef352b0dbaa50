"""Spark session configuration tuned for the library's jobs. Results do not depend on these settings."""

import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark regenerates a running query's plan description after every stage, so keep it short.
    "spark.sql.ui.explainMode": "simple",
    # Repeated fits generate the same code, but a single fit overflows the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Tables processed in local mode are small, so scans need small file splits to run in parallel across cores.
_LOCAL_SPLIT_SIZES = {
    "spark.sql.files.openCostInBytes": 1 << 20,
    "spark.hadoop.parquet.block.size": 1 << 20,
}


def get_session(
    app_name: str = "starfit",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return the active session unchanged, or create one if there is none.

    If ``local_cores`` is set, a new session runs in local mode and is sized for that many cores. Otherwise, the
    master and sizing come from ``spark-submit``.
    """
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName(app_name).config(map=_SETTINGS)
    if local_cores:
        local_settings = _LOCAL_SPLIT_SIZES | {
            "spark.sql.shuffle.partitions": local_cores
        }
        builder = builder.master(f"local[{local_cores}]").config(map=local_settings)
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as ``spark.checkpoint.dir`` or ``setCheckpointDir`` names it.

    A cluster must name one. A session that runs in a single process and names none is given a temporary one.
    """
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="starfit-"))
    return context.getCheckpointDir()
