"""Append-only tables that several jobs can write to, with gapless offsets.

An append first writes its rows to a folder of its own.  It then becomes part
of the table in one step, by creating the next numbered file of the table's
log, which holds the folder's name and the offset of its first row.  Only one
writer can create a given file; the others take the next number.  Readers see
the folders named in the log and nothing else, so a job that stops half-way
leaves no rows behind.  An append may carry a batch name: a batch that is in
the log already adds nothing, so a batch can be tried again at any time.

Creating a file that must not exist is one step on HDFS and on local disks.
Object stores without that promise need a table format with transactions.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railfeed.operators.ordered import with_global_index

_ENTRY = "number long, batch string, folder string, start long, n_rows long"
_PLACE = "__place"


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file with its text in one step; False if there is one already."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    staged = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{uuid.uuid4().hex}")
    out = fs.create(staged, False)
    out.write(bytearray(text.encode()))
    out.close()
    try:
        if fs.getUri().getScheme() == "file":  # a rename would replace the other writer's file
            os.link(staged.toUri().getPath(), target.toUri().getPath())
        else:
            files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
            files.rename(staged, target, spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
    except FileExistsError:
        return False
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
            raise
        return False
    finally:
        fs.delete(staged, False)
    return True


def _entries(spark: SparkSession, where: str) -> list:
    """The table's appends in order; one small row each."""
    try:
        return spark.read.schema(_ENTRY).json(f"{where}/log").orderBy("number").collect()
    except AnalysisException as error:  # nothing stored yet; other read errors must stop the job
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def is_log(spark: SparkSession, where: str) -> bool:
    return bool(_entries(spark, where))


def _rows(spark: SparkSession, where: str, entries: list, offset: str) -> DataFrame:
    folders = [f"{where}/data/folder={e.folder}" for e in entries]
    rows = spark.read.option("basePath", f"{where}/data").parquet(*folders)
    if _PLACE not in rows.columns:
        return rows.drop("folder")
    starts = spark.createDataFrame([(e.folder, e.start) for e in entries], "folder string, __start long")
    others = [c for c in rows.columns if c not in (_PLACE, "folder")]
    return rows.join(F.broadcast(starts), "folder").select(
        (F.col("__start") + F.col(_PLACE)).alias(offset), *others)


def read_log(spark: SparkSession, where: str, batch: str | None = None, offset: str = "offset") -> DataFrame:
    """All rows appended to ``where``, or those of one batch, with their ``offset`` if they have any."""
    entries = [e for e in _entries(spark, where) if batch in (None, e.batch)]
    if not entries:
        raise ValueError(f"nothing was appended to {where}")
    return _rows(spark, where, entries, offset)


def follow_log(spark: SparkSession, where: str, max_appends: int | None = None) -> DataFrame:
    """The table's appends as a stream, for a job that keeps up with its writers.

    A stream of rows would miss which folders belong to the table.  This one
    has a small row per append; ``appended`` gives the rows of a micro-batch.
    """
    reader = spark.readStream.schema(_ENTRY).option("maxFileAge", "36500d")  # a job may resume after a long stop
    if max_appends:
        reader = reader.option("maxFilesPerTrigger", max_appends)
    return reader.json(f"{where.rstrip('/')}/log")


def appended(batch: DataFrame, where: str, offset: str = "offset") -> DataFrame:
    """The rows of the appends in a micro-batch of ``follow_log``."""
    return _rows(batch.sparkSession, where.rstrip("/"), batch.orderBy("number").collect(), offset)


def append_log(
    rows: DataFrame, where: str, batch: str | None = None, order: Sequence[str] = (),
    unique: Sequence[str] = (), offset: str = "offset",
) -> DataFrame:
    """Append ``rows`` to the table at ``where``; returns what the batch added.

    With ``order``, rows get offsets in that order, continuing after the last
    one stored.  With ``unique``, rows whose values in these columns are stored
    already are left out, also if another job stores them in the meantime; the
    rows given must not repeat these values themselves.
    """
    spark, where = rows.sparkSession, where.rstrip("/")
    batch, folder, checked = batch or uuid.uuid4().hex, None, 0
    while True:
        entries = _entries(spark, where)
        if any(e.batch == batch for e in entries):
            return read_log(spark, where, batch, offset)
        if folder is None or (unique and len(entries) > checked):
            if unique and len(entries) > checked:
                stored = _rows(spark, where, entries[checked:], offset).select(*unique)
                rows = rows.join(stored, list(unique), "left_anti").select(*rows.columns)
            folder, checked = uuid.uuid4().hex, len(entries)
            placed = with_global_index(rows, list(order), _PLACE) if order else rows
            path = f"{where}/data/folder={folder}"
            placed.write.parquet(path)
            written = spark.read.parquet(path)
            n_rows, rows = written.count(), written.drop(_PLACE)
        start = entries[-1].start + entries[-1].n_rows if entries else 0
        entry = {"number": len(entries), "batch": batch, "folder": folder, "start": start, "n_rows": n_rows}
        if create_once(spark, f"{where}/log/{len(entries):012d}.json", json.dumps(entry)):
            return read_log(spark, where, batch, offset)
