"""Session settings the jobs rely on, and the shared folder for job state."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: JSON objects that repeat a key keep the last
# occurrence, and hours and days are UTC.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
}


def _ship_code() -> None:
    """Pickle this package's Python helpers by value, so executors need not install it."""
    from pyspark import cloudpickle

    import railfeed

    try:
        cloudpickle.register_pickle_by_value(railfeed)
    except ValueError:
        pass


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the feed jobs depend on."""
    _ship_code()
    for k, v in REQUIRED_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def builder(
    master: str = "local[*]",
    app: str = "railfeed",
    shuffle_partitions: int = 8,
    driver_memory: str = "8g",
):
    """A session builder with the settings used for local runs and tests."""
    b = (
        SparkSession.builder.master(master)
        .config("spark.driver.memory", driver_memory)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.railfeed.decodePartitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # seen ids never expire: keep streaming state in RocksDB, off the heap
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    for k, v in REQUIRED_CONF.items():
        b = b.config(k, v)
    return b


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach).  In
    local mode, and only when nothing is set, a fresh folder is created and
    registered, as tests do.  DataFrame checkpoints go to the same place.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="railfeed-state-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A new folder for one run of a job, under the checkpoint root.

    Each run gets its own folder (named by the job, a digest of its inputs
    and a unique run id), so a run never picks up state left by another.
    Jobs that resume after a stop are given their folder by the caller.
    """
    tag = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/railfeed/{job}/{tag}-{uuid.uuid4().hex[:12]}"
