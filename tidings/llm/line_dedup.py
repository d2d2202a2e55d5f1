"""Cross-document line deduplication using sorted line hashes and per-document keep bitmaps.

Text is split on ``\\n``, and lines are compared by a normalized key: whitespace is trimmed and ASCII letters are
lowercased. The document with the smallest ``doc_id`` keeps every occurrence of a key, and all other documents
drop it. Lines whose key is shorter than ``min_chars`` are always kept. Only built-in Spark functions are used.

Null or empty text counts as one empty line and is left unchanged. Rows that share an id count as one document, so
duplicate rows do not remove each other's lines. Rows with a null id count as one document that sorts last.
Other columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    first,
    flatten,
    get,
    length,
    lit,
    lower,
    md5,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from tidings.functions.fields import quoted
from tidings.llm.common import WHITE_SPACE, bind_once, working_space
from tidings.storage.scratch import materialize

MIN_CHARS = 10


def build_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return ``(doc_id, text_hash, n_dropped, flips)`` for each document with lines to drop; others are omitted.

    ``flips`` is the run-length encoded bitmap: the zero-based line numbers at which it toggles between keep and
    drop. For example, ``[2, 5]`` drops lines 2, 3 and 4. Lines are shuffled as 128-bit hashes, never as text.

    One line can appear in a third of all documents, so the first sort is salted to mitigate skew. Only the
    first document in each salt bucket reaches the second sort, which therefore handles few rows per hash.
    """
    spark = docs.sparkSession
    num_salt_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with working_space(spark) as persist_result:
        occurrences = materialize(_extract_line_occurrences(docs, min_chars), "lines")
        salted_pass = materialize(
            _mark_first_documents(
                occurrences, pmod(xxhash64("doc_id"), lit(num_salt_buckets))
            ),
            "lanes",
        )
        global_pass = _mark_first_documents(salted_pass.filter("is_first"), lit(0))
        duplicates = salted_pass.unionByName(global_pass).filter("NOT is_first")
        by_document = duplicates.groupBy("doc_id", "text_hash").agg(
            collect_set("position").alias("positions")
        )
        n_dropped = size("positions").cast("long").alias("n_dropped")
        return persist_result(
            by_document.select(
                "doc_id",
                "text_hash",
                n_dropped,
                _run_length_encode(col("positions")).alias("flips"),
            )
        )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, dropped_column: str | None = None
) -> DataFrame:
    """Filter each document's lines by its keep bitmap. ``text`` becomes empty if every line is dropped.

    If ``dropped_column`` is given, that column is added or overwritten with the number of dropped lines.
    """
    join_condition = docs["doc_id"].eqNullSafe(bitmaps["doc_id"]) & (
        xxhash64(docs["text"]) == bitmaps["text_hash"]
    )
    # Bitmaps are much smaller than the texts, so use a shuffle hash join to avoid sorting the texts.
    joined = docs.join(bitmaps.hint("shuffle_hash"), join_condition, "left")
    columns = {name: docs[quoted(name)] for name in docs.columns}
    flips = bitmaps["flips"]
    columns["text"] = when(flips.isNull(), docs["text"]).otherwise(
        _filter_lines_by_bitmap(docs["text"], flips)
    )
    if dropped_column:
        columns[dropped_column] = coalesce(bitmaps["n_dropped"], lit(0))
    return joined.select([column.alias(name) for name, column in columns.items()])


def deduplicate_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, dropped_column: str | None = None
) -> DataFrame:
    """Remove lines that appear in an earlier document, preserving every row of ``docs``."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars), dropped_column)


def _extract_line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    hashed = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        split("text", "\n").alias("lines"),
    )
    lines = hashed.select(
        "doc_id", "text_hash", posexplode_outer("lines").alias("position", "line")
    )
    line = btrim("line", lit(WHITE_SPACE))
    # ``lower`` also changes non-ASCII letters, but on pure ASCII it matches ``translate`` and is much faster.
    dedup_key = when(length(line) == octet_length(line), lower(line)).otherwise(
        translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    long_lines = lines.filter(length(line) >= min_chars)
    return long_lines.select(
        unhex(md5(dedup_key)).alias("line_hash"), "doc_id", "position", "text_hash"
    )


def _mark_first_documents(occurrences: DataFrame, salt: Column) -> DataFrame:
    """Range-partition by hash and salt, sort by document and position, and flag each group's first document."""
    window = Window.partitionBy("line_hash", "lane").orderBy(
        asc_nulls_last("doc_id"), "position"
    )
    first_doc_id = first("doc_id").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partitioned = occurrences.withColumn("lane", salt).repartitionByRange(
        "line_hash", "lane"
    )
    return partitioned.withColumn(
        "is_first", first_doc_id.eqNullSafe(col("doc_id"))
    ).drop("lane")


def _run_length_encode(positions: Column) -> Column:
    next_positions = transform(positions, lambda position: position + 1)
    return sort_array(
        concat(
            array_except(positions, next_positions),
            array_except(next_positions, positions),
        )
    )


def _filter_lines_by_bitmap(text: Column, flips: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        def slice_run(run_index: Column) -> Column:
            start = coalesce(get(flips, 2 * run_index - 1), lit(0))
            end = coalesce(get(flips, 2 * run_index), size(lines))
            return when(
                start < end, transform(sequence(start, end - 1), lambda i: lines[i])
            ).otherwise(array())

        return flatten(
            transform(sequence(lit(0), shiftright(size(flips), 1)), slice_run)
        )

    return array_join(bind_once(split(text, "\n"), filter_lines), "\n")
