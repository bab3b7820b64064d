"""Session helpers: a local session for development, and work folders for jobs.

Jobs that cut lineage, resume after a stop or write reports need a folder that every
executor can reach. That folder is the one the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

BATCH_BOUND, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "tessera", **conf) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads the folder the cluster configured. A local session with none configured gets a
    temporary folder; on a cluster a missing setting is an error, because a folder on one
    machine would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tessera-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it without its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def small_batches(df):
    """``df``, in a session whose Python workers get rows in batches of a few megabytes.

    By default Spark sends 10,000 rows at once, however long their texts are, and both the executor
    and the worker hold them whole. A bound that the session already sets is kept.
    """
    conf = df.sparkSession.conf
    if BATCH_BOUND not in conf.getAll:
        conf.set(BATCH_BOUND, BATCH_BYTES)
    return df


def write_observed(df, path: str, **metrics) -> dict:
    """Write ``df`` as Parquet to ``path`` and return aggregate ``metrics`` observed in the same job.

    Iterative jobs learn from the write itself whether a round changed anything, with no
    second pass over the data.
    """
    from pyspark.sql import Observation

    obs = Observation()
    df.observe(obs, *[m.alias(name) for name, m in metrics.items()]).write.parquet(path)
    return obs.get


def unused_path(spark: SparkSession, path: str) -> str:
    """``path``, or a new name beside it if a stopped run has left something there."""
    return f"{path}-{uuid.uuid4().hex[:8]}" if path_exists(spark, path) else path


def fingerprint(*tables) -> str:
    """A name for the rows of some tables, whatever their order: equal rows, equal name."""
    from pyspark.sql import functions as F

    parts = []
    for df in tables:
        hashed = df.select(F.xxhash64(*sorted(df.columns)).cast("decimal(20,0)").alias("h"))
        n, total = hashed.agg(F.count("*"), F.coalesce(F.sum("h"), F.lit(0))).first()
        parts.append(f"{n:x}.{int(total) & (1 << 64) - 1:016x}")
    return "-".join(parts)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a folder, and those above it, unless it exists."""
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (empty if it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote earlier in the same run (never a caller's path)."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
