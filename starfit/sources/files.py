"""Helpers for folder listings and small marker files on any Hadoop-compatible file system configured in Spark."""

from pyspark.sql import SparkSession

_created_folders: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically, so that readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def create_folder(spark: SparkSession, folder: str, temporary: bool = False) -> None:
    """Create a folder, failing if it already exists. A ``temporary`` folder is deleted when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    _created_folders.add(folder)
    if temporary:
        fs.deleteOnExit(hadoop_path)


def is_own_folder(folder: str) -> bool:
    """Return whether ``folder`` was created by :func:`create_folder` in this process."""
    return folder in _created_folders


def remove_created_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder created by :func:`create_folder` in this process. Any other path raises ``PermissionError``."""
    if not is_own_folder(folder):
        raise PermissionError(f"{folder} was not created by this run")
    _created_folders.difference_update(
        [path for path in list(_created_folders) if f"{path}/".startswith(f"{folder}/")]
    )
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)
