"""Small text files on any file system that Spark can reach."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def file_names(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Names in ``folder`` that end in ``suffix``; a folder that does not exist has none."""
    files, target = _located(spark, folder)
    names = [status.getPath().getName() for status in files.listStatus(target)] if files.exists(target) else []
    return [name for name in names if name.endswith(suffix)]


def read_text_file(spark: SparkSession, path: str) -> str:
    files, target = _located(spark, path)
    stream = files.open(target)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a file that readers see whole or not at all; fail if there is one already."""
    context, jvm = spark.sparkContext, spark.sparkContext._jvm
    draft = f"{path}.{uuid.uuid4().hex}"
    files, written = _located(spark, draft)
    stream = files.create(written, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    target = files.makeQualified(jvm.org.apache.hadoop.fs.Path(path))
    options = context._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    mover = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), context._jsc.hadoopConfiguration())
    try:
        mover.rename(files.makeQualified(written), target, options)
    except Py4JJavaError as error:
        files.delete(written, False)
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            raise FileExistsError(path) from None
        raise
