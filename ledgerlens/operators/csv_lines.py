"""Assemble CSV lines into records without scanning any file sequentially.

A quoted field may contain line breaks. Counting quotes from the start of the file would find them, but
one unbalanced quote would corrupt every later record. Lines are therefore merged only when they form
exactly one record with the expected field count. Any other line is treated as a single-line record.

A line is a boundary (``is_edge``) unless it could be an interior line of a multiline record. A multiline
record always spans two consecutive boundaries, so each is compared only with the previous one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from ledgerlens.functions.csv_text import (
    as_continuation_line,
    ends_with_open_quote,
    ends_with_complete_field,
    count_delimiters,
)
from ledgerlens.operators.timelines import Timelines, prefix_sum, previous_non_null
from ledgerlens.sources.scratch import materialize


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to the output of ``read_lines``, keeping only the first file's header for each source."""
    numbered = (
        Timelines.of(
            materialize(lines), [], ["source_name", "file", "block", "position"]
        )
        .look_back(
            lines_before=prefix_sum(lit(1)),
            previous=previous_non_null(struct("source_name", "file")),
        )
        .rows
    )
    previous = col("previous")
    is_repeated_header = previous["source_name"].eqNullSafe(col("source_name")) & (
        previous["file"] != col("file")
    )
    line_no = (col("lines_before") + 1).alias("line_no")
    return numbered.filter(~is_repeated_header).select(
        line_no, "source_name", "line_text", "file"
    )


def assemble_records(lines: DataFrame, field_count: Column) -> DataFrame:
    """Return the records a sequential read of each ``file`` would produce, resuming after each malformed line.

    ``lines`` must also have ``line_no``, ``source_name`` and ``line_text``. One trailing carriage return
    is stripped from each line, and empty lines between records are skipped. Each record has
    ``record_no`` (its first line number), ``record_text``, ``line_count`` and ``damaged``.
    """
    with_starts = materialize(
        _with_record_starts(materialize(_classify_lines(lines, field_count)))
    )
    reversed_timelines = Timelines.of(with_starts, ["file"], [bitwise_not("line_no")])
    assigned_lines = reversed_timelines.look_back(
        next_start=previous_non_null(col("start"))
    ).rows
    # A line belongs to the next record to end, provided that record starts at or before the line.
    first_line = coalesce(
        "start", when(col("next_start") <= col("line_no"), col("next_start"))
    )
    assigned_lines = materialize(
        assigned_lines.select(
            "line_no", "source_name", "text", "is_record", first_line.alias("record_no")
        )
    )

    line_texts = sort_array(collect_list(struct("line_no", "text")))["text"]
    multiline_records = (
        assigned_lines.filter(col("record_no").isNotNull())
        .groupBy("record_no", "source_name")
        .agg(
            array_join(line_texts, "\n").alias("record_text"),
            count("*").alias("line_count"),
        )
        .withColumn("damaged", lit(False))
    )
    single_lines = assigned_lines.filter(
        col("record_no").isNull() & (col("text") != "")
    )
    return multiline_records.union(
        single_lines.select("line_no", "source_name", "text", lit(1), ~col("is_record"))
    )


def _classify_lines(lines: DataFrame, field_count: Column) -> DataFrame:
    """Classify each line both as the start of a record and as the continuation of a quoted field."""
    text = col("text")
    remaining_delimiters = field_count - 1 - count_delimiters(text)
    return lines.withColumn("text", regexp_replace("line_text", r"\r\z", "")).select(
        "line_no",
        "source_name",
        "file",
        "text",
        (ends_with_complete_field(text) & remaining_delimiters.eqNullSafe(0)).alias(
            "is_record"
        ),
        when(ends_with_open_quote(text), remaining_delimiters).alias("commas_due"),
        (~ends_with_open_quote(as_continuation_line(text))).alias("is_edge"),
        ends_with_complete_field(as_continuation_line(text)).alias("can_end"),
        count_delimiters(as_continuation_line(text)).alias("inner_commas"),
    )


def _with_record_starts(lines: DataFrame) -> DataFrame:
    """Set ``start`` on the last line of each multiline record to the record's first line number.

    A boundary that ends one record cannot start the next. When consecutive boundaries could each
    complete a record with the previous one, only every other one does.
    """
    is_boundary = col("is_edge")
    delimiter_count = col("commas_before") + col("inner_commas")
    candidate_start = struct(
        "line_no", (delimiter_count + col("commas_due")).alias("commas_at_end")
    )
    completes_record = (
        is_boundary
        & col("can_end")
        & col("opening.commas_at_end").eqNullSafe(delimiter_count)
    )
    annotated = (
        Timelines.of(lines, ["file"], ["line_no"])
        .look_back(
            edge_no=prefix_sum(is_boundary.cast("int")),
            commas_before=prefix_sum(col("inner_commas")),
        )
        .look_back(opening=previous_non_null(when(is_boundary, candidate_start)))
        .look_back(
            first_in_row=previous_non_null(
                when(is_boundary & ~completes_record, col("edge_no"))
            )
        )
        .rows
    )
    start = when(
        completes_record & ((col("edge_no") - col("first_in_row")) % 2 == 1),
        col("opening.line_no"),
    )
    return annotated.select(
        "line_no", "source_name", "file", "text", "is_record", start.alias("start")
    )
