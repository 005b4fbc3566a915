"""Small text files in any folder that Spark can reach, written so that readers see all of a file or nothing."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _folder(spark: SparkSession, path: str):
    jvm = spark._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), place, jvm


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in ``folder``, without those still being written; none if it does not exist."""
    fs, place, _ = _folder(spark, folder)
    if not fs.exists(place):
        return []
    return [name for name in (f.getPath().getName() for f in fs.listStatus(place)) if not name.startswith((".", "_"))]


def read_text(spark: SparkSession, path: str) -> str:
    fs, place, jvm = _folder(spark, path)
    stream = fs.open(place)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write the new file ``path``: first under a hidden name of its own, then moved into place in one step."""
    fs, place, jvm = _folder(spark, path)
    hidden = jvm.org.apache.hadoop.fs.Path(place.getParent(), f"_{uuid.uuid4().hex}")
    stream = fs.create(hidden, False)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    if not fs.rename(hidden, place):
        raise OSError(f"could not publish {path}")
