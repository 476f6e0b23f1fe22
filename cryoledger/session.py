"""Session settings the jobs are written for, and the shared work folder.

The jobs rely on adaptive query execution (runtime choice of broadcast or sort-merge joins,
partition coalescing and skew-join splitting), ANSI casts (bad text fails instead of turning
into null) and a checkpoint folder on shared storage for lineage cuts and written tables.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes. Cluster deployments pass them with spark-submit; tests use
# ``local_session``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cryoledger") -> SparkSession:
    """A local session with the recommended settings, for tests and local runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000000")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints and written tables go there because every executor can read it back after a
    failure. When the setting is absent on a local master (a test or a laptop run), a fresh
    folder is taken for this session; on a cluster the setting is required.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cryoledger-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def lasting_dir(spark: SparkSession) -> str:
    """The shared folder itself, for tables that later sessions read and replace.

    Spark keeps the checkpoints of each application in a subfolder of its own, which ``shared_dir``
    returns; what is stored there is lost to the next application.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured.rstrip("/") if configured else shared_dir(spark).rsplit("/", 1)[0]


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
