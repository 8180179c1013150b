"""Small file-system helpers on the Hadoop FileSystem of the session.

They work on any file system Spark can read (local, HDFS, object stores), so
the store and the landing ledger need no shared local disk.  Markers are
written to a temporary name and renamed, so a reader sees a whole marker or
none.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    path: str
    size: int
    modified_ms: int


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (with scheme), as Spark reports file paths."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_files(spark: SparkSession, directory: str, pattern: str = "*") -> list[FileInfo]:
    """Data files in ``directory`` whose name matches the glob ``pattern``.

    A matching folder is a table stored as part files; all data files in it are listed.
    """
    fs, p = _fs(spark, directory)
    if not fs.exists(p):
        return []
    jvm = spark._jvm
    glob = jvm.org.apache.hadoop.fs.Path(p, pattern)
    statuses = fs.globStatus(glob) or []
    out = []
    for st in statuses:
        name = st.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if st.isFile():
            out.append(FileInfo(str(st.getPath().toString()), int(st.getLen()), int(st.getModificationTime())))
        else:
            out += list_files(spark, str(st.getPath().toString()))
    return sorted(out, key=lambda f: (f.modified_ms, f.path))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path`` (a file or a folder, recursively); 0 if it is missing."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Names of the entries of ``directory`` (files and folders)."""
    fs, p = _fs(spark, directory)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes ``text`` to ``path`` atomically; fails if ``path`` already exists."""
    fs, p = _fs(spark, path)
    jvm = spark._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f"._tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        fs.delete(tmp, False)
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    jvm = spark._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Removes a folder that this process wrote in the current run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/"), *[r.strip("/") for r in rest]])


def scratch_root(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is shared by the driver and
    all executors, unlike a machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return join(base, "histloom", f"{name}-{uuid.uuid4().hex[:12]}")
