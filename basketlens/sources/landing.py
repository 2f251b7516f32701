"""The landing bucket: files of text lines per task and phase.

Files land under ``<bucket>/<Task>/<Phase>/yyyy/mm/dd/<file>``.  A file belongs
to a task and phase when its path starts with exactly that folder and no
folder or file name below it starts with ``_`` or ``.`` (temporary uploads,
staging files).  Sibling folders such as ``KMeans/Training-backup`` do not
match because the folder prefix includes the trailing slash.

Two entry points give the same ``(path, value, modified_at)`` shape:

* :func:`read_landed_files` scans storage itself (any Hadoop URI), with the
  path and modification time from the file metadata;
* a ``landed_lines`` table that already holds those columns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import exists, qualify

DEFAULT_BUCKET = "s3a://shop-landing-zone"
TASKS = ("KMeans", "Churn", "Recommendations")
PHASES = ("Training", "Process")

# Line format of each task folder.
JSON_FORMAT = "json"
CSV_FORMAT = "csv"
RATINGS_FORMAT = "ratings"


def folder_format(task: str, phase: str) -> str:
    """The line format of a task folder."""
    if task == "Recommendations":
        return RATINGS_FORMAT if phase == "Training" else CSV_FORMAT
    return JSON_FORMAT


def folder_prefix(task: str, phase: str, bucket: str = DEFAULT_BUCKET) -> str:
    if task not in TASKS:
        raise ValueError(f"unknown task {task!r}; expected one of {TASKS}")
    if phase not in PHASES:
        raise ValueError(f"unknown phase {phase!r}; expected one of {PHASES}")
    return f"{bucket.rstrip('/')}/{task}/{phase}/"


def in_folder(path: Column, task: str, phase: str, bucket: str = DEFAULT_BUCKET) -> Column:
    """Whether a file path belongs to a task folder (see the module notes)."""
    prefix = folder_prefix(task, phase, bucket)
    below = F.substring(path, len(prefix) + 1, 1 << 30)
    return path.startswith(prefix) & (F.length(below) > 0) & ~below.rlike(r"(^|/)[._]")


def task_lines(lines: DataFrame, task: str, phase: str, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """All lines of a task folder's files as one multiset (UNION ALL of the files)."""
    return lines.where(in_folder(F.col("path"), task, phase, bucket))


def task_files(lines: DataFrame, task: str, phase: str, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """One row per file of a task folder: path, line count, modification time."""
    return (
        task_lines(lines, task, phase, bucket)
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("lines"), F.max("modified_at").alias("modified_at"))
    )


def task_and_phase(path: Column, bucket: str = DEFAULT_BUCKET) -> tuple[Column, Column]:
    """Task and phase of a path inside one of the six folders, else nulls.

    One regular expression splits the path; the rest below the folder must
    have no hidden or temporary name, as in :func:`in_folder`.
    """
    pattern = "^" + re.escape(bucket.rstrip("/") + "/") + f"({'|'.join(TASKS)})/({'|'.join(PHASES)})/(.+)$"
    below = F.regexp_extract(path, pattern, 3)
    ok = (F.length(below) > 0) & ~below.rlike(r"(^|/)[._]")
    task = F.when(ok, F.regexp_extract(path, pattern, 1))
    phase = F.when(ok, F.regexp_extract(path, pattern, 2))
    return task, phase


def list_landed_files(spark: SparkSession, root: str, task: str, phase: str) -> DataFrame:
    """(path, location, modified_at) of the files of one task folder in storage, from the file listing alone; none is opened.

    ``path`` is the one that :func:`read_landed_files` gives to lines, ``location``
    the one to read the file by.
    """
    root = qualify(spark, root)
    folder = folder_prefix(task, phase, root)
    if not exists(spark, folder):
        return spark.createDataFrame([], "path string, location string, modified_at timestamp")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    files = files.select(F.col("_metadata.file_path").alias("path"), F.col("path").alias("location"), F.col("modificationTime").alias("modified_at"))
    return files.where(in_folder(F.col("path"), task, phase, root))


def read_landed_files(spark: SparkSession, root: str, task: str, phase: str) -> DataFrame:
    """Scan one task folder in storage into ``(path, value, modified_at)`` lines.

    ``root`` is the bucket or folder URI holding the task folders.  Hidden and
    temporary names are skipped by the file listing and again by the path rule.
    """
    root = qualify(spark, root)
    folder = folder_prefix(task, phase, root)
    lines = _lines_of(spark.read.option("recursiveFileLookup", "true").text(folder))
    return lines.where(in_folder(F.col("path"), task, phase, root))


def read_listed_files(spark: SparkSession, locations: list[str]) -> DataFrame:
    """Lines of some files of :func:`list_landed_files`, in the form of :func:`read_landed_files`."""
    if not locations:
        return spark.createDataFrame([], "path string, value string, modified_at timestamp")
    return _lines_of(spark.read.text([re.sub(r"([\\\[\]{}*?,])", r"\\\1", x) for x in locations]))  # names are not patterns


def _lines_of(text: DataFrame) -> DataFrame:
    return text.select(F.col("_metadata.file_path").alias("path"), "value", F.col("_metadata.file_modification_time").alias("modified_at"))
