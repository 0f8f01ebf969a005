"""Session-level helpers: table loading, scratch folders and scoped settings."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from tidewater.storage import locate, make_folder

#: Lets a finished write give back the disk of its shuffles, so that a job of many steps holds those of one at a time.
DROP_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        # Set at run time rather than at start-up: apply it to the context too.
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that stage data need a folder "
            "shared by all executors"
        )
    # Local mode only: every task runs on this machine, so a local folder is shared.
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the session's shared checkpoint folder.

    Jobs write staged tables, stream checkpoints and exports here.  Each call
    returns a new path, so concurrent or repeated runs never collide.  The
    path keeps the checkpoint folder's scheme, so it names the same storage on
    every machine whatever the default file system is.
    """
    root = _checkpoint_root(spark).rstrip("/")
    if root.startswith("file:"):
        root = "file:///" + root[len("file:"):].lstrip("/")
    path = f"{root}/tidewater/{purpose}-{uuid.uuid4().hex[:12]}"
    make_folder(path)
    return path


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set session settings for the duration of a block, then restore them."""
    keys = {k: str(v) for k, v in settings.items()}
    previous = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    Used where a job must read a stable copy before overwriting its own input,
    or where row numbering must not change between two passes.
    """
    _checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back; what was shuffled for it leaves the disk."""
    with session_conf(df.sparkSession, DROP_SHUFFLES):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Like ``stage``, but columnar and compressed: for results that are large or
    of which later steps read only some columns.
    """
    return _stored(df, f"{scratch_dir(df.sparkSession, purpose)}/rows")


@contextlib.contextmanager
def passing_tables(spark: SparkSession, purpose: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like ``stage_table``, whose tables are removed at the end of the block."""
    folder = scratch_dir(spark, purpose)
    try:
        yield lambda df, name: _stored(df, f"{folder}/{name}")
    finally:
        system, path = locate(folder)
        system.delete_dir(path)
