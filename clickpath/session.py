"""A SparkSession configured for the jobs in this package."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC so timestamps print as the export's clock,
# adaptive execution for runtime coalescing and skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "clickpath", conf: dict | None = None) -> SparkSession:
    """Get or create a session with the recommended settings (plus `conf`)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up from its settings.

    Uses the SparkContext's checkpoint folder, else `spark.checkpoint.dir`.
    Only a local-mode session with neither gets a fresh folder of its own; on
    a cluster the folder must be configured, since it has to be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        configured = tempfile.mkdtemp(prefix="clickpath-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df):
    """Write `df` to the checkpoint folder and continue from the written copy.

    Every later use of the result reads the same rows, even where the plan
    would otherwise recompute a branch whose row order (and so a sampled range
    partitioning) can differ between runs; it also cuts the lineage, so a lost
    executor does not send recomputation back to the scan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stream_checkpoint_root(spark: SparkSession) -> str:
    """Stable folder for streaming checkpoints, so a restarted job finds its progress.

    This is the configured `spark.checkpoint.dir` itself (not the per-application
    subfolder SparkContext creates under it).
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    return (configured or checkpoint_dir(spark)).rstrip("/") + "/streams"


def stage_table(df, name: str = "stage"):
    """Write `df` as Parquet under the checkpoint folder and continue from the files.

    Used for narrow intermediate tables that several branches read: the costly
    upstream (parsing nested events) runs once, later reads prune columns, and
    the lineage stops at the files.
    """
    import uuid

    root = checkpoint_dir(df.sparkSession).rstrip("/")
    path = f"{root}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
