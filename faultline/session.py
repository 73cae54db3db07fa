"""Session helpers: recommended settings, checkpoint folder, lineage cuts.

Iterative operators (graph traversal) cut the logical plan after every level
with a reliable `checkpoint()`, written under the folder the cluster names in
`spark.checkpoint.dir`, so a lost executor never forces a replay of earlier
levels and plans stay shallow.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings this library is designed around. They are applied only
# where the session has not set them itself.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Traversal stages multiply rows after the shuffle read (frontier x arcs),
    # so small shuffles must not be merged into one task; large inputs are
    # unaffected because their partitions exceed this floor anyway.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
}


def local_session(app: str = "faultline", cores: int | str = "*",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A local session for development, tests and single-node timing."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_SQL_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting one only where none is configured.

    A cluster names a shared folder in `spark.checkpoint.dir`; that is used
    as is. Only a local-mode session without one gets a fresh temporary
    folder (every task runs on this machine, so a local folder is shared).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative graph operators need a "
            "shared checkpoint folder on a cluster")
    folder = tempfile.mkdtemp(prefix="faultline-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and cut its lineage with a reliable checkpoint."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
