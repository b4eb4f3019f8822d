"""File system operations that PySpark does not expose. They work on any Hadoop-compatible file system."""

import re
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def _java_class(spark: SparkSession, class_name: str):
    """Look up a Java class by fully qualified name, using one JVM call instead of one per name segment."""
    return getattr(spark._jvm, class_name)


def _as_sequence(spark: SparkSession, java_array):
    return _java_class(spark, "scala.Predef").genericWrapArray(java_array).toSeq()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as Spark's file sources report it."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the qualified paths matching a glob pattern, fetched from the JVM in a single transfer."""
    file_system, hadoop_pattern = _resolve(spark, pattern)
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(hadoop_pattern)
    )
    return _as_sequence(spark, paths).mkString("\0").split("\0") if paths else []


def input_files(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the qualified ``path`` of each input file of ``df``. The list stays in the JVM."""
    spark = df.sparkSession
    encoder = _java_class(spark, "org.apache.spark.sql.Encoders").STRING()
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(
            _as_sequence(spark, df._jdf.inputFiles()), encoder
        ),
        spark,
    )
    return uris_df.selectExpr(
        "url_decode(replace(replace(value, ':///', ':/'), '+', '%2B')) AS path"
    )


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, hadoop_pattern = _resolve(spark, pattern)
    return bool(file_system.globStatus(hadoop_pattern))


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file within or across file systems."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_util = _java_class(spark, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *_resolve(spark, source), *_resolve(spark, target), False, hadoop_conf
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def delete_now(spark: SparkSession, temp_dir: str) -> None:
    """Recursively delete a temporary directory created by this application."""
    file_system, hadoop_path = _resolve(spark, temp_dir)
    file_system.delete(hadoop_path, True)


def delete_at_exit(spark: SparkSession, temp_dir: str) -> None:
    """Mark a temporary directory just created by this application for deletion on exit."""
    file_system, hadoop_path = _resolve(spark, temp_dir)
    file_system.deleteOnExit(hadoop_path)
