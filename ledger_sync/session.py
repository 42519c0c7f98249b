"""Spark session setup and fault-tolerant storage of intermediate results."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ledger_sync.sources import files

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # An API page can exceed 100 KB, and the vectorized reader holds a full batch in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # API pages compress about 15x, so even a small split has enough parsing work to justify its own task.
    "spark.sql.files.openCostInBytes": "256k",
    # One load generates more classes than the default codegen cache holds, so every micro-batch would recompile.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With an isolated class loader, each streaming query would recompile all generated code on startup.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Local mode only. Clusters have their own JVM options and benefit from parallel file listing.
LOCAL_SETTINGS = {
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}

_temporary_paths: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "temporary_paths", default=None
)
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Externally created sessions are also supported."""
    local_conf = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("ledger-sync").config(
        map={**SETTINGS, **local_conf, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder until it ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        if not checkpoint_dir:
            checkpoint_dir = Path(tempfile.mkdtemp(prefix="ledger-sync-")).as_uri()
            files.remove_on_exit(spark, checkpoint_dir)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def make_temporary_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, registered for cleanup by the enclosing :func:`temporary_tables` block, if any."""
    path = make_scratch_path(spark, prefix)
    if (temp_paths := _temporary_paths.get()) is not None:
        temp_paths.append((spark, path))
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared directory and read it back.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics, so a
    join broadcasts it only when it is small. It is deleted when the enclosing
    :func:`temporary_tables` block exits, or on application exit if there is no such block.
    """
    spark = rows.sparkSession
    path = make_temporary_path(spark, "table")
    rows.write.parquet(path)
    if _temporary_paths.get() is None:
        files.remove_on_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete only the intermediate tables created within this block or decorated job."""
    temp_paths = []
    reset_token = _temporary_paths.set(temp_paths)
    try:
        yield
    finally:
        _temporary_paths.reset(reset_token)
        for spark, path in temp_paths:
            files.remove(spark, path)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application so that Python tasks can import it."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{make_scratch_path(spark, package_dir.name)}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    files.remove_on_exit(spark, path)
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
