"""Readers for landed files. A corrupt file or line produces an error row instead of failing the job."""

from __future__ import annotations

import uuid
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

from backhaul.functions.documents import is_json_object
from backhaul.operators.mail import WorkbookDecoder, open_workbooks
from backhaul.operators.relational import with_column_no_pushdown
from backhaul.runtime import java_paths_to_strings, resolve_hadoop_path, materialize
from backhaul.sources.tables import ORDER_RESPONSES

# Hadoop glob matching the file and directory names that Spark's readers skip.
_HIDDEN_FILE_GLOB = "{[_.]*,*._COPYING_}"
_LINKS_PER_VIEW = 2000


def read_workbook_folder(
    spark: SparkSession, folder: str, decoder: WorkbookDecoder | None = None
) -> DataFrame:
    """Read a folder recursively into one row per file: file_name, size_bytes, and the cell grid or an error.

    The many small files are rebalanced into normal-sized partitions, decoded once and checkpointed. Empty files
    and names starting with "_" or ".", which Spark's reader skips, are included too. All I/O uses the
    Hadoop FileSystem API, so the folder can be on any storage that Spark can read.
    """

    def decode_files(files: DataFrame) -> DataFrame:
        file_contents = files.select(
            _uri_to_path("uri"), col("length").alias("size_bytes"), "content"
        )
        return materialize(open_workbooks(file_contents.hint("rebalance"), decoder))

    scan = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    workbooks = decode_files(scan.withColumn("uri", col("_metadata.file_path")))
    fs, root = resolve_hadoop_path(spark, folder)
    if workbooks.count() < fs.getContentSummary(root).getFileCount():
        hidden_uris = _list_hidden_files(spark, folder)
        if hidden_uris:
            workbooks = workbooks.unionByName(
                decode_files(_read_via_viewfs(spark, hidden_uris))
            )
        all_files = _create_string_df(
            spark,
            uri=sorted(
                {*java_paths_to_strings(spark, scan._jdf.inputFiles()), *hidden_uris}
            ),
        )
        empty_files = all_files.withColumn("path", _uri_to_path("uri")).join(
            workbooks, "path", "left_anti"
        )
        workbooks = workbooks.unionByName(
            decode_files(
                empty_files.selectExpr("uri", "0L AS length", "X'' AS content")
            )
        )
    error = when(col("size_bytes") == 0, "the file is empty").otherwise(col("error"))
    return workbooks.withColumns(
        {"file_name": substring_index("path", "/", -1), "error": error}
    )


def read_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON Lines files of order responses into one row per non-blank line, with its file_name.

    corrupt_line holds the raw text of a line that is truncated, doesn't match the schema or has no response_id.
    """
    raw_line = col("value")
    schema = f"{ORDER_RESPONSES.ddl}, mismatch string"
    lines = (
        spark.read.text(folder)
        .filter(raw_line.rlike(r"\S"))
        .select("_metadata.file_name", "value")
    )
    parsed_lines = with_column_no_pushdown(
        lines,
        "response",
        when(
            is_json_object(raw_line),
            from_json(raw_line, schema, {"columnNameOfCorruptRecord": "mismatch"}),
        ),
    )
    is_corrupt = expr("response.response_id IS NULL OR response.mismatch IS NOT NULL")
    return parsed_lines.select(
        "file_name", when(is_corrupt, raw_line).alias("corrupt_line"), "response.*"
    ).drop("mismatch")


def _list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the URIs of hidden files and of files inside hidden directories."""
    fs, root = resolve_hadoop_path(spark, folder)
    level_glob = str(root).rstrip("/")
    hidden_uris = set()
    while fs.globStatus(resolve_hadoop_path(spark, f"{level_glob}/*")[1]):
        for status in fs.globStatus(
            resolve_hadoop_path(spark, f"{level_glob}/{_HIDDEN_FILE_GLOB}")[1]
        ):
            files = fs.listFiles(status.getPath(), True)
            while files.hasNext():
                hidden_uris.add(files.next().getPath().toUri().toString())
        level_glob += "/*"
    return sorted(hidden_uris)


def _read_via_viewfs(spark: SparkSession, uris: list[str]) -> DataFrame:
    """Read the uri, length and content of each non-empty file in `uris`, bypassing Spark's hidden-file filter.

    Hadoop ViewFs mounts each file under a numeric alias. Nothing is copied or renamed: the mount
    links are passed as reader options, and tasks read the files in place.
    """
    scans = []
    for start in range(0, len(uris), _LINKS_PER_VIEW):
        mount_table, batch_uris = (
            f"view{uuid.uuid4().hex}",
            uris[start : start + _LINKS_PER_VIEW],
        )
        aliases = [str(index) for index in range(len(batch_uris))]
        link_options = {
            f"fs.viewfs.mounttable.{mount_table}.link./{alias}": uri
            for alias, uri in zip(aliases, batch_uris)
        }
        reader = (
            spark.read.format("binaryFile")
            .options(**link_options)
            .option("fs.viewfs.enable.inner.cache", "false")
        )
        scan = reader.load([f"viewfs://{mount_table}/{alias}" for alias in aliases])
        uri_lookup = broadcast(_create_string_df(spark, alias=aliases, uri=batch_uris))
        scans.append(
            scan.withColumn("alias", col("_metadata.file_name")).join(
                uri_lookup, "alias"
            )
        )
    return reduce(DataFrame.union, scans)


def _create_string_df(spark: SparkSession, **columns: list[str]) -> DataFrame:
    return spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.string()) for name, values in columns.items()}
        )
    )


def _uri_to_path(uri_col: str) -> Column:
    without_scheme = regexp_replace(uri_col, r"\A[^:/]+:/+", "/")
    return url_decode(replace(without_scheme, lit("+"), lit("%2B"))).alias("path")
