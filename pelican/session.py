"""Session helpers: table loading and the shared folder where jobs keep their outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table named ``name`` from a folder of tables."""
    allow_repeated_keys(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects that repeat a key parse, as most JSON readers do; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def landed_files(tables_dir: str, name: str) -> str:
    """A path for streams that matches the table ``name``, be it one file or a folder of files.

    Streams accept a single file only through a pattern, so the last letter is one.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. When it is unset
    and Spark runs in local mode (tests, a laptop), a fresh local folder is created and set.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    local = tempfile.mkdtemp(prefix="pelican-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code in tasks can open local paths."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def arrow_filesystem(root: str):
    """The Arrow file system of a root that Hadoop may spell otherwise, and the path in it.

    Takes plain paths, ``file:/x``, ``file:///x``, and ``s3a://`` or ``s3n://`` for S3.
    """
    from pyarrow import fs

    return fs.FileSystem.from_uri(arrow_uri(root))


def arrow_uri(root: str) -> str:
    """``root`` as a URI that Arrow knows."""
    if is_local_path(root):
        return "file://" + local_path(root)
    scheme, rest = root.split("://", 1)
    return {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme) + "://" + rest


def is_local_path(path: str) -> bool:
    return path.startswith("file:") or "://" not in path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers before Python code runs in tasks.

    When the package is not installed on the executors, a zip of it is written below the
    shared folder once per application and added with ``addPyFile``.
    """
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = f"{fresh_dir(spark, 'code')}/pelican.zip"
    local = local_path(target)
    if not is_local_path(target):
        local = os.path.join(tempfile.mkdtemp(prefix="pelican-code-"), "pelican.zip")
    os.makedirs(os.path.dirname(local), exist_ok=True)
    with zipfile.ZipFile(local, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(local)
    _SHIPPED.add(app)
