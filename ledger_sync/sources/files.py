"""Parquet readers and file utilities for any Hadoop-compatible file system."""

from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from ledger_sync.schemas import Schema, to_ddl


def read_parquet(
    spark: SparkSession, schema: Schema, paths: Sequence[str], **options: str
) -> DataFrame:
    """Read Parquet with an explicit schema. If there are no paths, return an empty DataFrame with that schema."""
    if not paths:
        null_columns = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
        )
        return spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")
    return spark.read.schema(to_ddl(schema)).options(**options).parquet(*paths)


def read_stream(spark: SparkSession, schema: Schema, path: str) -> DataFrame:
    """Read a Parquet file or directory as a stream. Spark accepts a single file only through a glob pattern."""
    parent, _, name = path.rpartition("/")
    return spark.readStream.schema(to_ddl(schema)).parquet(f"{parent}/{{{name}}}")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob. They are fetched from the JVM as one string to avoid slow per-path calls."""
    fs, hadoop_path = locate(spark, pattern)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(hadoop_path)
    )
    if not paths:
        return []
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file, failing if it already exists."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory created by this run."""
    fs, hadoop_path = locate(spark, path)
    fs.delete(hadoop_path, True)


def remove_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a file or directory created by this run for deletion on application exit."""
    fs, hadoop_path = locate(spark, path)
    fs.deleteOnExit(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, raising ``FileExistsError`` if the target already exists."""
    (fs, target_path), (_, source_path) = locate(spark, target), locate(spark, source)
    target_exists = fs.exists(target_path)
    if not target_exists and not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")
    # If a concurrent writer created the target after the check, the rename moved the source inside it.
    if target_exists or fs.exists(
        locate(spark, f"{target}/{source_path.getName()}")[1]
    ):
        raise FileExistsError(
            f"{target} exists already; is another job writing to the same tables?"
        )


def locate(
    spark: SparkSession, path: str | JavaObject
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
