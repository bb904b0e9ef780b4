"""Read CSV files of any size in parallel, including files with line breaks in quoted fields.

Spark splits a file into blocks of lines without knowing which lines are inside quotes. However, a line
can only preserve the quote state, toggle it or reset it to a constant, and the same holds for a block.
The state is therefore computed within each block and then across one summary row per block.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import date
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    is_valid_utf8,
    lag,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from walletlake.datasets import DATASETS
from walletlake.functions import csv_text
from walletlake.operators.frames import union_all
from walletlake.operators.joins import balanced_join
from walletlake.operators.ordered import with_running_totals
from walletlake.runtime import materialize, create_small_dataframe
from walletlake.sources.csv_files import split_records, unusual_header, verdict
from walletlake.sources.folders import Folder

# Spark config key for the maximum size of a multiline record. A larger record fails its whole file.
MAX_RECORD_BYTES = "spark.walletlake.most_record_bytes"

_LINES_SCHEMA = (
    "file_id bigint, block bigint, line bigint, text string, ends_in_return boolean"
)
_LINE_ORDER_COLUMNS = ["block", "line"]


def list_batch_files(folder: Folder, batch_id: str, delivery_date: date) -> DataFrame:
    """List the five ``<dataset>.csv`` files expected in a batch folder, for ingestion."""
    paths = {
        dataset.name: (folder / f"{dataset.name}.csv").path for dataset in DATASETS
    }
    return list_dataset_files(folder.spark, paths, batch_id, delivery_date)


def list_dataset_files(
    spark: SparkSession, paths: Mapping[str, str], batch_id: str, delivery_date: date
) -> DataFrame:
    """List one file per dataset in ``paths``, with a null ``path`` if the file is missing."""
    entries = [
        (
            batch_id,
            dataset,
            basename(path),
            delivery_date,
            path if Folder(spark, path).is_file() else None,
        )
        for dataset, path in paths.items()
    ]
    schema = "batch_id string, dataset string, file_name string, delivery_date date, path string"
    files_df = create_small_dataframe(spark, entries, schema)
    return files_df.select(xxhash64("batch_id", "dataset").alias("file_id"), "*")


def parse_files(files_df: DataFrame) -> DataFrame:
    """Return validation results and records for files supplied by ``content`` or by ``path``."""
    return (
        materialize(scan_records(files_df), ["dataset"])
        if "path" in files_df.columns
        else split_records(files_df)
    )


def scan_records(files_df: DataFrame) -> DataFrame:
    """Validate and split files like ``split_records``, for a small number of files supplied by ``path``."""
    records_df = _assemble_records(_add_quote_state(_read_lines(files_df)))
    text = col("text")
    position = struct(*_LINE_ORDER_COLUMNS)
    record_count = col("found")
    field_count = size(csv_text.split_fields(text))
    file_stats_df = records_df.groupBy("file_id").agg(
        count("*").alias("found"),
        F.min(position).alias("header_place"),
        csv_text.split_fields(min_by(text, position)).alias("header"),
        F.max(field_count).alias("width"),
        bool_and(is_valid_utf8(text)).alias("is_readable"),
        bool_or("is_unclosed").alias("is_unclosed"),
        bool_or("is_too_large").alias("is_too_large"),
    )
    validation_result = verdict(
        record_count - 1,
        missing=col("path").isNull(),
        hidden=col("file_name").rlike("^[_.]") & record_count.isNull(),
        unreadable=~col("is_readable"),
        blank=record_count.isNull(),
        unclosed=col("is_unclosed"),
        too_large=col("is_too_large"),
        too_wide=col("width") > size("header"),
        header_only=record_count == 1,
    )
    file_status_df = materialize(
        files_df.join(file_stats_df, "file_id", "left")
        .withColumns({"verdict": validation_result, "unusual_header": unusual_header()})
        .select(
            *files_df.drop("path").columns,
            "unusual_header",
            "header_place",
            "verdict.*",
        )
    )
    accepted_df = balanced_join(
        records_df.select("file_id", text.alias("record"), position.alias("place")),
        file_status_df.filter(col("failure").isNull()),
        ["file_id"],
        "inner",
        where=col("place") != col("header_place"),
    )
    return union_all([accepted_df, file_status_df]).drop("place", "header_place")


def _read_lines(files_df: DataFrame) -> DataFrame:
    spark = files_df.sparkSession
    position_cols = [col("_metadata.file_block_start"), monotonically_increasing_id()]
    dfs = [create_small_dataframe(spark, [], _LINES_SCHEMA)]
    for file_id, path in files_df.select("file_id", "path").dropna().collect():
        ends_with_cr = lit(Folder(spark, path).last_byte() == b"\r")
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
        lines_df = spark.read.text(escaped_path, lineSep="\n").select(
            lit(file_id), *position_cols, "value", ends_with_cr
        )
        dfs.append(lines_df.toDF(*dfs[0].columns))
    return union_all(dfs)


def _accumulate_quote_transitions(
    transitions_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Replace each row's quote state transition with the cumulative transition through that row.

    A transition gives the resulting state for each starting state: ``if_outside`` and ``if_inside``.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outside = col("if_outside")
    inside = col("if_inside")
    flipped = col("flipped")
    reset_state = last(
        when(outside == inside, outside != flipped), ignorenulls=True
    ).over(running_window)

    def state_after(initial_state: bool) -> Column:
        return coalesce(reset_state, lit(initial_state)) != flipped

    return (
        transitions_df.withColumn(
            "flipped", count_if(outside & ~inside).over(running_window) % 2 == 1
        )
        .withColumns({"if_outside": state_after(False), "if_inside": state_after(True)})
        .drop("flipped")
    )


def _add_quote_state(lines_df: DataFrame) -> DataFrame:
    """Flag lines that start or end inside quotes, and all lines of files with an unclosed quote."""
    text = col("text")
    block_window = Window.partitionBy("file_id", "block").orderBy("line")
    transitions = {
        "if_outside": csv_text.has_unclosed_quote(concat(lit(","), text)),
        "if_inside": ~text.contains('"')
        | csv_text.has_unclosed_quote(concat(lit('"'), text)),
    }
    lines_df = materialize(
        _accumulate_quote_transitions(
            lines_df.withColumns(transitions), block_window
        ).withColumn("before", lag(struct(*transitions)).over(block_window))
    )
    file_window = Window.partitionBy("file_id")
    blocks_df = lines_df.groupBy("file_id", "block").agg(
        F.max("line").alias("last_line"),
        *[max_by(name, "line").alias(name) for name in transitions],
    )
    blocks_df = _accumulate_quote_transitions(
        blocks_df, file_window.orderBy("block")
    ).select(
        "file_id",
        "block",
        lag("if_outside", default=False)
        .over(file_window.orderBy("block"))
        .alias("entered_inside"),
        max_by("if_outside", "block").over(file_window).alias("is_unclosed"),
        max_by("last_line", "block").over(file_window).alias("last_line"),
    )
    block_starts_inside = col("entered_inside")

    def apply_transition(transition: Column) -> Column:
        return when(block_starts_inside, transition["if_inside"]).otherwise(
            transition["if_outside"]
        )

    # A carriage return at the very end of a file is data. Double it so it survives line-ending removal.
    has_cr_at_eof = col("ends_in_return") & (col("line") == col("last_line"))
    return balanced_join(
        lines_df, blocks_df, ["file_id", "block"], "inner"
    ).withColumns(
        {
            "text": when(has_cr_at_eof, concat(text, lit("\r"))).otherwise(text),
            "starts_inside": coalesce(
                apply_transition(col("before")), block_starts_inside
            ),
            "ends_inside": apply_transition(struct(*transitions)),
        }
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record, except in files with an unclosed quote.

    Record sizes are checked first. An oversized record is never assembled; its file is flagged instead.
    """
    is_fragment = (col("starts_inside") | col("ends_inside")) & ~col("is_unclosed")
    columns = ["file_id", "is_unclosed", *_LINE_ORDER_COLUMNS, "text"]
    starts_record = (~col("starts_inside")).cast("int").alias("opens")
    fragments = col("pieces")
    fragments_df = with_running_totals(
        lines_df.filter(is_fragment).select(*columns, starts_record),
        ["file_id"],
        _LINE_ORDER_COLUMNS,
        ["opens"],
    )
    sizes_df = fragments_df.groupBy("file_id", "running_opens").agg(
        F.sum(octet_length("text") + 1).alias("bytes")
    )
    max_bytes = int(lines_df.sparkSession.conf.get(MAX_RECORD_BYTES, str(16 << 20)))
    rejected_files_df = materialize(
        sizes_df.filter(col("bytes") > max_bytes).select("file_id").distinct()
    )
    multiline_df = (
        balanced_join(fragments_df, rejected_files_df, ["file_id"], "left_anti")
        .groupBy("file_id", "running_opens")
        .agg(sort_array(collect_list(struct(*columns))).alias("pieces"))
        .select(
            fragments[0]
            .withField("text", array_join(fragments["text"], "\n"))
            .alias("record")
        )
        .select("record.*")
    )
    records_df = (
        union_all([lines_df.filter(~is_fragment).select(columns), multiline_df])
        .filter(~col("text").isin("", "\r"))
        .withColumn("text", _strip_carriage_return(col("text")))
    )
    return union_all(
        [records_df, rejected_files_df.withColumn("is_too_large", lit(True))]
    )


def _strip_carriage_return(text: Column) -> Column:
    """Strip a trailing carriage return at the byte level, so invalid UTF-8 is preserved for detection."""
    stripped = substring(text.cast("binary"), lit(1), octet_length(text) - 1).cast(
        "string"
    )
    return when(text.endswith("\r"), stripped).otherwise(text)
