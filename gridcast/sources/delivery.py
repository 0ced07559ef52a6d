"""Layouts of the files in a delivery, read in tasks from their footers and headers.

Spark takes the layout of a folder from one of its files and fills what others lack with nulls.
Here every file tells its own columns, so an incomplete one is named instead of loaded.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYOUT = "uri string, columns array<string>, types array<string>, row_count long"
#: A CSV header is looked for in so many bytes at the beginning of a file.
HEADER_BYTES = 1 << 20


def _layout(uri: str, fmt: str) -> tuple[list[str], list[str], int | None]:
    """Column names and types, and the number of rows if the file's footer tells."""
    files, path = pa.fs.FileSystem.from_uri(uri)
    if fmt == "parquet":
        with files.open_input_file(path) as f:
            found = pa.parquet.ParquetFile(f)
            return found.schema_arrow.names, [str(t) for t in found.schema_arrow.types], found.metadata.num_rows
    with files.open_input_stream(path) as f:
        names = next(csv.reader(io.StringIO(f.read(HEADER_BYTES).decode("utf-8-sig", "replace"))), [])
    return names, ["string"] * len(names), None


def file_layouts(spark: SparkSession, uris: Sequence[str], fmt: str) -> DataFrame:
    """``uri, columns, types`` and ``row_count`` (null for CSV) of each file.

    Files in a store that pyarrow can't open are read by Spark, one after another.
    """
    def read(batches):
        for b in batches:
            rows = []
            for uri in b.column("uri").to_pylist():
                try:
                    rows.append((uri, *_layout(uri, fmt)))
                except (pa.ArrowInvalid, pa.ArrowNotImplementedError, ImportError):
                    rows.append((uri, None, None, None))
            kinds = [pa.string(), pa.list_(pa.string()), pa.list_(pa.string()), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["uri", "columns", "types", "row_count"])

    files = spark.createDataFrame([(u,) for u in uris], "uri string").repartition(min(len(uris), 200))
    found = [tuple(r) for r in files.mapInArrow(read, LAYOUT).collect()]
    for i, (uri, columns, *_) in enumerate(found):
        if columns is None:
            schema = spark.read.format(fmt).option("header", "true").load(unquote(uri)).schema
            found[i] = (uri, schema.names, [f.dataType.simpleString() for f in schema], None)
    return spark.createDataFrame(found, LAYOUT)


def _row_counts(spark: SparkSession, folder: str, fmt: str) -> DataFrame:
    """Records of each file, whatever its columns."""
    reader = spark.read.format(fmt).schema("record string")
    if fmt == "csv":
        reader = reader.option("header", "true").option("escape", '"')
    return reader.load(folder).groupBy(F.col("_metadata.file_name").alias("name")).agg(F.count(F.lit(1)).alias("counted"))


def inspected_files(spark: SparkSession, folder: str, feed: str, required: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """One row per file of ``folder``: ``feed, file`` (its name), ``rows, missing_columns, accepted`` and ``uri``."""
    uris = spark.read.format(fmt).load(folder).inputFiles()
    name = F.element_at(F.split("uri", "/"), -1)
    layouts = file_layouts(spark, uris, fmt).withColumn("name", F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))))
    lacks = F.array_sort(F.array_except(F.array(*map(F.lit, required)), "columns"))
    counts = _row_counts(spark, folder, fmt)
    return layouts.join(counts, "name", "left").select(
        F.lit(feed).alias("feed"), F.regexp_replace("name", r"\.[^.]*$", "").alias("file"),
        F.coalesce("row_count", "counted", F.lit(0)).cast("long").alias("rows"), lacks.alias("missing_columns"), (F.size(lacks) == 0).alias("accepted"), "uri",
    )


def receive_delivery(spark: SparkSession, folders: Mapping[str, str], output: str, fmt: str = "parquet") -> DataFrame:
    """Load the complete files of every feed's folder and set the others aside.

    Each feed's rows are written as one table to ``output/<feed>``. The report, one row per file,
    goes to ``output/files`` and is returned. Files that lack a column stay where they are; one
    bad file changes nothing for the others.
    """
    from gridcast.sources.feeds import FEEDS, load_feed

    report = None
    for feed, folder in folders.items():
        files = inspected_files(spark, folder, feed, FEEDS[feed].required, fmt)
        report = files if report is None else report.unionByName(files)
    if report is None:
        raise ValueError("a delivery needs at least one feed")
    report.write.parquet(f"{output}/files")
    report = spark.read.parquet(f"{output}/files")
    accepted: dict[str, list[str]] = {}
    for r in report.where("accepted").select("feed", "uri").collect():
        accepted.setdefault(r.feed, []).append(unquote(r.uri))
    for feed, paths in accepted.items():
        load_feed(spark, paths, feed, fmt=fmt, keep_ts=True).write.parquet(f"{output}/{feed}")
    return report
