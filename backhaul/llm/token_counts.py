"""Count tokens per document in flat token files, which have separators but no index."""

from __future__ import annotations

import re
from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
)

from backhaul.llm.batches import map_batches
from backhaul.operators.relational import with_join_hint
from backhaul.runtime import stage

# Blocks per page. The prefix scan runs within each page, then across the pages of a file.
_PAGE_BLOCKS = 1024
_TOKENS_PER_TASK = 2**26


def list_token_files(
    spark: SparkSession, directory: str, glob: str = "*.bin"
) -> DataFrame:
    """Recursively list the (path, length) of matching files. As in Spark, names starting with `_` or `.` are hidden."""
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=glob, recursiveFileLookup=True)
        .load(directory)
    )
    return files_df.select(col("_metadata.file_path").alias("path"), "length")


def count_tokens(
    files_df: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 2**22
) -> DataFrame:
    """Return one row per document: path, zero-based doc_no, `start` token offset, n_tokens and `terminated`.

    `files_df` has a `path` URI and a `length` in bytes. Each file is an array of token ids of the NumPy
    `dtype`, in which `separator` follows each document and isn't counted. Two consecutive separators delimit an
    empty document, and a long document may span any number of blocks. Tokens after the last separator form an
    unterminated document. Empty files or input produce no rows, and trailing bytes of an incomplete id
    are ignored. Files are deduplicated by path, and rows with a null path or length are skipped. Other
    columns are ignored.

    On filesystems that Arrow can open, tasks read only their own blocks. Other filesystems fall back to
    Spark's reader, which loads whole files and rejects any larger than 2 GB.

    Blocks of `block_tokens` tokens are scanned independently. A prefix scan of their separator counts and last
    separator offsets then identifies the document at the start of each block, even if it began many blocks earlier.
    """
    sizes_df = (
        files_df.filter("path IS NOT NULL")
        .groupBy("path")
        .agg(F.max("length").alias("length"))
    )
    sizes_df = sizes_df.selectExpr(
        "path", f"length DIV {np.dtype(dtype).itemsize} AS tokens"
    ).filter("tokens > 0")
    sizes_df = sizes_df.withColumn(
        "store", regexp_extract("path", r"^[^:/]+:(//[^/]*)?", 0)
    )
    store_stats = (
        sizes_df.groupBy("store").agg(F.min("path"), F.sum("tokens")).collect()
    )
    fallback_stores = [
        store
        for store, sample_path, _ in store_stats
        if not _is_arrow_readable(sample_path)
    ]
    total_tokens = sum(tokens for *_, tokens in store_stats)
    num_partitions = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        total_tokens // _TOKENS_PER_TASK,
    )

    block_index = expr(f"explode(sequence(0, (tokens - 1) DIV {block_tokens:d}))")
    blocks = (
        sizes_df.filter(~col("store").isin(fallback_stores))
        .withColumn("block", block_index)
        .repartition(num_partitions, "path", "block")
    )
    blocks = blocks.withColumn("content", lit(None).cast("binary"))
    if fallback_stores:
        block_bytes = block_tokens * np.dtype(dtype).itemsize
        fallback_df = _read_whole_files(
            sizes_df.filter(col("store").isin(fallback_stores))
        ).withColumn("block", block_index)
        block_content = expr(
            f"substring(content, block * {block_bytes:d} + 1, {block_bytes:d})"
        )
        blocks = blocks.unionByName(fallback_df.withColumn("content", block_content))
    find_separators = partial(_find_separators, separator, dtype, block_tokens)
    scanned_df = stage(
        map_batches(
            blocks,
            find_separators,
            "path string, tokens long, block long, ends array<long>",
        )
    )
    doc_ends_df = _with_document_offsets(scanned_df).select(
        "*", posexplode("ends").alias("place", "end")
    )
    start = coalesce(get("ends", col("place") - 1), "end_before", lit(-1)) + 1
    return doc_ends_df.select(
        "path",
        (col("docs_before") + col("place")).alias("doc_no"),
        start.alias("start"),
        (col("end") - start).alias("n_tokens"),
        (col("end") < col("tokens")).alias("terminated"),
    )


def _open(uri: str) -> pa.NativeFile:
    """Open a file with Arrow, mapping Hadoop's s3a and s3n schemes to Arrow's s3."""
    filesystem, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return filesystem.open_input_file(path)


def _is_arrow_readable(uri: str) -> bool:
    try:
        _open(uri).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def _read_whole_files(files_df: DataFrame) -> DataFrame:
    """Add `content` using Spark's reader. Joins on normalized paths, since Spark may format them differently."""

    def normalize_path(uri_col: str) -> Column:
        path = replace(
            regexp_replace(uri_col, r"^([^:/]+:)?/+", ""), lit("+"), lit("%2B")
        )
        return url_decode(path).alias("file")

    paths = [unquote(path) for (path,) in files_df.select("path").collect()]
    content_df = (
        files_df.sparkSession.read.format("binaryFile")
        .load(paths)
        .select(normalize_path("_metadata.file_path"), "content")
    )
    return content_df.join(
        with_join_hint(stage(files_df.select("*", normalize_path("path")))), "file"
    ).drop("file")


def _with_document_offsets(blocks: DataFrame) -> DataFrame:
    """Add the number of documents that end before each block in its file, and the end offset of the last one."""
    block_stats_df = blocks.selectExpr(
        "path",
        "block",
        f"block DIV {_PAGE_BLOCKS} AS page",
        "size(ends) AS docs",
        "array_max(ends) AS last",
    )
    page_stats_df = block_stats_df.groupBy("path", "page").agg(
        F.sum("docs").alias("docs"), F.max("last").alias("last")
    )
    page_offsets_df = _exclusive_scan(page_stats_df, ["path"], "page").toDF(
        "path", "page", "page_docs", "page_last"
    )
    block_offsets_df = _exclusive_scan(block_stats_df, ["path", "page"], "block").join(
        page_offsets_df, ["path", "page"]
    )
    offset_exprs = (
        "docs + page_docs AS docs_before",
        "greatest(last, page_last) AS end_before",
    )
    return blocks.join(
        block_offsets_df.selectExpr("path", "block", *offset_exprs), ["path", "block"]
    )


def _exclusive_scan(
    df: DataFrame, partition_cols: list[str], order_col: str
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    docs_before = coalesce(F.sum("docs").over(preceding_window), lit(0))
    return df.select(
        *partition_cols,
        order_col,
        docs_before.alias("docs"),
        F.max("last").over(preceding_window).alias("last"),
    )


def _find_separators(
    separator: int, dtype: str, block_tokens: int, blocks: pa.RecordBatch
) -> dict:
    """Find each block's document end offsets: every separator, plus end of file if the final separator is missing."""
    itemsize, ends = np.dtype(dtype).itemsize, []
    for row in blocks.to_pylist():
        file_tokens = row["tokens"]
        content = row["content"]
        start = row["block"] * block_tokens
        count = min(block_tokens, file_tokens - start)
        if content is None:
            with _open(row["path"]) as file:
                content = file.read_at(count * itemsize, start * itemsize)
        token_ids = np.frombuffer(content, dtype, count)
        separator_offsets = start + np.flatnonzero(token_ids == separator)
        ends.append(
            np.append(separator_offsets, file_tokens)
            if start + count == file_tokens and token_ids[-1] != separator
            else separator_offsets
        )
    return dict(zip(blocks.column_names, blocks.columns)) | {"ends": ends}
