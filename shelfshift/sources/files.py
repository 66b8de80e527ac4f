"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession

# Write option that creates a `_SUCCESS` marker file on completion.
MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _open(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def child(folder: str, name: str) -> str:
    """Return the path of `name` under `folder`, which may be a URI."""
    return f"{str(folder).rstrip('/')}/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, an empty list if it is missing, or just its own name if it is a file."""
    fs, hadoop_path = _open(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_folders_containing(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Return the sorted names of the subfolders that contain a file called `name`."""
    escaped = "".join(
        f"\\{char}" if char in "\\*?[]{}" else char for char in str(folder)
    )
    fs, pattern = _open(spark, child(escaped, f"*/{name}"))
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or ()
    )


def read_parquet_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Return the column names of a Parquet file or folder, or None if there are no data files.

    Reads one file's footer and partition path directly. Spark's schema inference would launch a job,
    which takes longer than many of the queries.
    """
    fs, hadoop_path = _open(spark, path)
    root = fs.makeQualified(hadoop_path).toString()
    file_iterator = fs.listFiles(hadoop_path, True)
    while file_iterator.hasNext():
        status = file_iterator.next()
        segments = status.getPath().toString().removeprefix(root).split("/")
        if not any(segment.startswith(("_", ".")) for segment in segments):
            input_file_cls = getattr(
                spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
            )
            reader_cls = getattr(
                spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
            )
            with closing(
                reader_cls.open(
                    input_file_cls.fromStatus(status, spark._jsc.hadoopConfiguration())
                )
            ) as reader:
                data_columns = [
                    field.getName()
                    for field in reader.getFileMetaData()
                    .getSchema()
                    .getFields()
                    .toArray()
                ]
            return data_columns + [
                segment.partition("=")[0] for segment in segments[:-1] if "=" in segment
            ]
    return None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents, if they don't exist."""
    fs, hadoop_path = _open(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def mounted(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path for `path`, or None if it is only accessible through Hadoop."""
    qualified_path = qualify_path(spark, path)
    return (
        qualified_path.removeprefix("file:")
        if qualified_path.startswith("file:")
        else None
    )


def supports_concat(spark: SparkSession, path: str) -> bool:
    """Return whether the file system at `path` can concatenate files by relinking their blocks, as HDFS does."""
    fs, hadoop_path = _open(spark, path)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def join_parts(spark: SparkSession, parts: Sequence[str], path: str) -> None:
    """Concatenate newly written part files into a single file at `path`, removing the parts.

    Multiple parts require a file system with concat support (see `supports_concat`).
    """
    fs, target_path = _open(spark, path)
    part_paths = [_hadoop_path(spark, part) for part in parts]
    merged_path = part_paths[0]
    if len(part_paths) > 1:
        java_paths = spark.sparkContext._gateway.new_array(
            getattr(spark._jvm, "org.apache.hadoop.fs.Path"), len(part_paths)
        )
        java_paths[:] = part_paths
        merged_path = merged_path.suffix(".joined")
        fs.create(merged_path, False).close()
        fs.concat(merged_path, java_paths)
        for part_path in part_paths:
            fs.delete(part_path, False)
    if not fs.rename(merged_path, target_path):
        raise OSError(f"Could not rename {merged_path.toString()} to {path}.")
