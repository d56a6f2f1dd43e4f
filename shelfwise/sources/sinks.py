"""Table writers. Every layer is written whole and replaces its previous copy."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


# Tables that this process wrote, with the version it left there.
_OWN_VERSIONS: dict[str, int] = {}


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path object of ``path`` and the file system it lies on."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_of(spark: SparkSession, path: str) -> str:
    """The absolute path without scheme and host."""
    jpath, fs = _file_system(spark, path)
    return fs.makeQualified(jpath).toUri().getPath()


def _move(spark: SparkSession, source: str, target: str) -> None:
    jtarget, fs = _file_system(spark, target)
    fs.mkdirs(jtarget.getParent())
    if not fs.rename(_file_system(spark, source)[0], jtarget):
        raise OSError(f"could not move {source} to {target}")


def _delete(spark: SparkSession, path: str) -> None:
    jpath, fs = _file_system(spark, path)
    fs.delete(jpath, True)


def table_version(spark: SparkSession, path: str) -> int | None:
    """When the table at ``path`` was committed, in milliseconds; null when no complete table is there."""
    jpath, fs = _file_system(spark, f"{path.rstrip('/')}/_SUCCESS")
    return fs.getFileStatus(jpath).getModificationTime() if fs.exists(jpath) else None


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` as the new copy of the table at ``path``.

    The new copy is written whole beside the table and moved into place afterwards, so a failed write leaves
    the old copy readable. The old copy is deleted when this process wrote it; a copy that another run left
    moves to the folder ``_replaced`` beside the table, where its owner can restore or remove it.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    folder, name = path.rsplit("/", 1)
    fresh, old = (f"{folder}/{kind}/{name}-{uuid.uuid4().hex}" for kind in ("_new", "_replaced"))
    try:
        df.write.format(fmt).save(fresh)
    except Exception:
        _delete(spark, fresh)
        raise
    if path_exists(spark, path):
        own = path in _OWN_VERSIONS and _OWN_VERSIONS[path] == table_version(spark, path)
        _move(spark, path, old)
        try:
            _move(spark, fresh, path)
        except Exception:
            _move(spark, old, path)
            raise
        if own:
            _delete(spark, old)
    else:
        _move(spark, fresh, path)
    _OWN_VERSIONS[path] = table_version(spark, path)


def write_if_nonempty(df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Replace the table only when ``df`` has rows; otherwise keep the old copy.

    The emptiness probe stops at the first row, so it does not scan the input.
    """
    if df.isEmpty():
        return False
    replace_table(df, path, fmt)
    return True


def read_written(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jpath, fs = _file_system(spark, path)
    return bool(fs.exists(jpath))


def completed_table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table was fully committed at ``path`` (its success marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def fingerprint(spark: SparkSession, paths) -> str:
    """A short digest of the files under ``paths`` (names, sizes, modification times).

    It changes whenever an input table is rewritten, so derived layers keyed by
    it are rebuilt. Only file metadata is listed; no data is read.
    """
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for p in paths:
        jpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = jpath.getFileSystem(conf)
        if not fs.exists(jpath):
            entries.append(f"{p}:missing")
            continue
        it = fs.listFiles(jpath, True)
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode("utf-8")).hexdigest()[:16]
