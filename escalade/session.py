"""Session helpers: the shared work folder, scoped settings and table loading.

Jobs that write files (exports, archives, stream checkpoints, lineage cuts)
put them under the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir``.  Only a local-mode session without that
setting gets a fresh folder of its own, so unit runs work out of the box.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

_UNSET = object()


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` (or set through
    ``SparkContext.setCheckpointDir``) is used as is.  A local-mode session
    without one gets a new temporary folder, registered as its checkpoint
    folder; any other session without one is refused, because a
    machine-local folder is not visible to the executors of a cluster.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="escalade-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def scoped_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply runtime SQL settings for the body only, then restore them.

    Settings that were unset before are unset again afterwards.  Actions
    must run inside the body: plans pick up settings when they execute.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used by iterative jobs so that a lost executor recomputes from the last
    reliable checkpoint instead of replaying every iteration.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
