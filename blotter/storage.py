"""Filesystem helpers on top of the Hadoop FileSystem API.

Everything here works for any URI scheme the cluster has a connector for
(``file://``, ``hdfs://``, ``s3a://``, ``abfss://`` ...), because paths go
through Hadoop rather than the local ``os`` module.
"""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_GLOB_CHARS = set("*?[{")


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def hadoop_path(spark: SparkSession, path: str):
    """Return ``(FileSystem, Path)`` for ``path``."""
    jpath = _jvm(spark).org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and absolute, so that one place has one name; as it is if nothing can reach it."""
    try:
        fs, jpath = hadoop_path(spark, path)
        return fs.makeQualified(jpath).toString().rstrip("/")
    except Py4JJavaError:
        return path.rstrip("/")


def is_glob(path: str) -> bool:
    return any(ch in _GLOB_CHARS for ch in path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_path(spark, path)
    if is_glob(path):
        matches = fs.globStatus(jpath)
        return matches is not None and len(matches) > 0
    return bool(fs.exists(jpath))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, jpath = hadoop_path(spark, path)
    fs.mkdirs(jpath)


def is_hidden_name(name: str) -> bool:
    """Spark's rule for names its file scans skip (``_SUCCESS``, ``.crc``, ``_temporary``)."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def relative_parts(root: str, child: str) -> list[str]:
    root = root.rstrip("/")
    rel = child[len(root):] if child.startswith(root) else child
    return [p for p in rel.split("/") if p]


def data_files(spark: SparkSession, path: str, limit: int | None = None) -> list[str]:
    """Visible files below ``path`` (recursively), skipping hidden names.

    ``limit`` stops the listing early, so an existence check on a table
    with millions of files lists only one.
    """
    fs, jpath = hadoop_path(spark, path)
    if not fs.exists(jpath):
        return []
    root = fs.getFileStatus(jpath).getPath().toString()
    found: list[str] = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        name = it.next().getPath().toString()
        if any(is_hidden_name(p) for p in relative_parts(root, name)):
            continue
        found.append(name)
        if limit is not None and len(found) >= limit:
            break
    return found


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = hadoop_path(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        jvm = _jvm(spark)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing its previous content."""
    fs, jpath = hadoop_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file beside ``path`` and rename it over the old one, so that readers see either whole."""
    jvm = _jvm(spark)
    beside = f"{path}.{uuid.uuid4().hex[:8]}"
    write_text(spark, beside, text)
    fs, target = hadoop_path(spark, path)
    source = hadoop_path(spark, beside)[1]
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(source), fs.makeQualified(target), overwrite)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in folder ``path``; none if it doesn't exist."""
    fs, jpath = hadoop_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to ``target``, which must not exist yet."""
    fs, jpath = hadoop_path(spark, source)
    if not fs.rename(jpath, hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging, scratch)."""
    fs, jpath = hadoop_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor can reach, so a local
    temporary folder is used only when the session runs in local mode and
    no checkpoint folder is configured.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="blotter-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root, unique to this call."""
    path = f"{shared_root(spark)}/blotter/{label}-{uuid.uuid4().hex[:16]}"
    mkdirs(spark, path)
    return path
