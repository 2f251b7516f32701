"""Session helpers: time zone, shared work folders and checkpoints."""

from __future__ import annotations

import os
import tempfile
import time
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from basketlens.functions.columns import to_micros

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """All day arithmetic in this package is in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local session without either gets a fresh temporary
    folder; on a cluster a machine-local folder would be wrong, so the
    setting is then required.
    """
    path = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} must name a shared folder on a cluster (master {master})"
            )
        path = tempfile.mkdtemp(prefix="basketlens-")
        spark.sparkContext.setCheckpointDir(path)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a reused intermediate once and keep it as files in the shared folder.

    This is a reliable checkpoint: later steps read the files instead of
    recomputing the lineage, executors keep no cache that could pile up in a
    long-lived session, and losing an executor loses nothing.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"



def spread(df: DataFrame) -> DataFrame:
    """Spread an input read as fewer splits than there are cores over all cores.

    Large inputs arrive as many splits and are left alone; a few big files
    (or one) would otherwise be parsed by a few tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df



def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of a path (``/x`` becomes ``file:/x``), as file metadata reports it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hpath)).rstrip("/")


def exists(spark: SparkSession, uri: str) -> bool:
    """Whether a path exists on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(uri)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _fs(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(uri)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_text_file(spark: SparkSession, uri: str, text: str) -> bool:
    """Create a small text file; returns False (writing nothing) when it exists."""
    _, hpath, fs = _fs(spark, uri)
    if fs.exists(hpath):
        return False
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def read_text_file(spark: SparkSession, uri: str) -> str:
    jvm, hpath, fs = _fs(spark, uri)
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, uri: str) -> list[str]:
    """Names directly below a folder (empty when it does not exist)."""
    _, hpath, fs = _fs(spark, uri)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def new_version_dir(location: str) -> str:
    """A fresh folder for the next version of something stored at ``location``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{location.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def commit_version(spark: SparkSession, location: str, version_dir: str, since: datetime | None = None) -> None:
    """Make a fully written version current by adding a pointer file.

    It holds from now on, or from the UTC time ``since``.  Nothing is overwritten
    or removed: older versions stay readable, and a failed write never gets a
    pointer, so readers keep the previous version.
    """
    name = version_dir.rstrip("/").rsplit("/", 1)[1]
    stamp = to_micros(since) * 1000 if since else time.time_ns()
    write_text_file(spark, f"{location.rstrip('/')}/current-{stamp:020d}-{uuid.uuid4().hex[:8]}.txt", name)


def versions(spark: SparkSession, location: str) -> list[tuple[int, str]]:
    """(microseconds since 1970 from which it holds, folder) of every committed version, oldest first."""
    location = location.rstrip("/")
    pointers = [n for n in list_names(spark, location) if n.startswith("current-") and n.endswith(".txt")]
    return [(int(n.split("-")[1]) // 1000, f"{location}/{read_text_file(spark, f'{location}/{n}').strip()}") for n in pointers]


def current_version(spark: SparkSession, location: str) -> str | None:
    """The folder of the latest committed version, or None."""
    pointers = [n for n in list_names(spark, location) if n.startswith("current-") and n.endswith(".txt")]
    if not pointers:
        return None
    return f"{location.rstrip('/')}/{read_text_file(spark, location.rstrip('/') + '/' + pointers[-1]).strip()}"


def default_session(app: str = "basketlens", cores: int | None = None) -> SparkSession:
    """A session with the settings the package expects (for scripts and tests)."""
    cores = cores or int(os.environ.get("BASKETLENS_CORES", "8"))
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Stream state (seen topic positions, per-customer aggregates) lives
        # in RocksDB instead of the executor heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
