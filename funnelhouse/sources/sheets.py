"""Parse hand-edited CSV files with ragged rows, quoted line breaks and varying column counts.

Files from the landing table and from disk are both split into *logical lines*: one row per
`file_name` and `line_no`, numbered from 0 and skipping blank lines. A quoted line break does not
end a `line`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    from_csv,
    get,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from funnelhouse.functions.columns import ColumnLike, prevent_inlining, named
from funnelhouse.functions.text import fill_null, trimmed
from funnelhouse.operators.latest import get_current_records
from funnelhouse.operators.skew import salted_join
from funnelhouse.sources import files

OUTSIDE_LIST = "outside_list"
WIDE_REPORT = "wide_report"

# An external list has ten fields and no header. Only the first two are compared with the CRM.
LIST_FIELDS = ("email", "owner", *(f"field_{n}" for n in range(3, 11)))

# A quote is special only at the start of a cell. All quantifiers are possessive, so matching
# takes linear time and cannot overflow the stack on long cells.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,\r\n]*+'
_LINE_PATTERN = rf"(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_CELL_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
_STANDARD_LINE_PATTERN = rf'\A(?:(?:"{_QUOTED_TEXT_PATTERN}"|[^",]*+)(?:,|\z))*+\z'

# Maps a file segment's starting quote state (True = inside quotes) to its end state column.
_END_STATE_COLUMNS = {False: "if_outside", True: "if_inside"}


def get_latest_sheet_lines(landed_files: DataFrame, feed: str) -> DataFrame:
    """Return the logical lines from the latest upload of each file in `feed`."""
    uploads_df = landed_files.filter(col("feed") == feed).select(
        "file_name", "body", "seq"
    )
    return split_sheet_lines(get_current_records(uploads_df, "file_name"))


def split_sheet_lines(sheets_df: DataFrame) -> DataFrame:
    """Split whole files, given as `file_name` and `body`, into logical lines."""
    matches = regexp_extract_all("body", lit(_LINE_PATTERN), 0)
    lines = posexplode(F.filter(matches, lambda line: trimmed(line) != "")).alias(
        "line_no", "line"
    )
    return sheets_df.select("file_name", lines).repartition("file_name", "line_no")


def read_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read logical lines from the CSV files at or under `path`, identified by relative path.

    Large files are read in parallel, even with quoted line breaks. A task cannot know whether its
    split starts inside quotes, so it counts lines for both start states. Chaining these results,
    one row per split, then resolves each split's start state and first line number.

    A byte-order mark is dropped. An unclosed quote extends to the file's last line.
    """
    split_window = Window.partitionBy("file_name", "split").orderBy("place")
    physical_lines_df = _propagate_quote_state(
        _read_physical_lines(spark, path), split_window
    )
    for start_state, name in _END_STATE_COLUMNS.items():
        is_line_start = ~_starts_in_quotes(lit(start_state)) & ~col("is_blank")
        physical_lines_df = physical_lines_df.withColumn(
            f"lines_{name}", count_if(is_line_start).over(split_window)
        )

    resolved_df = physical_lines_df.join(
        _resolve_split_start_states(physical_lines_df), ["file_name", "split"]
    )
    numbered_df = resolved_df.filter(
        _starts_in_quotes(col("case")) | ~col("is_blank")
    ).withColumn("line_no", col("lines_before") + _line_count_for_state() - 1)
    sorted_fragments = sort_array(collect_list(struct("split", "place", "text")))[
        "text"
    ]
    line = regexp_replace(array_join(sorted_fragments, ""), r"(?:\r\n?|\n)\z", "")
    return numbered_df.groupBy("file_name", "line_no").agg(line.alias("line"))


def cell_count(line: ColumnLike) -> Column:
    return size(_extract_raw_cells(line))


def with_cells(lines_df: DataFrame, width: int) -> DataFrame:
    """Parse each line into a `cells` array, padded with '' or truncated to `width`.

    Well-formed lines use Spark's CSV parser. Unlike spreadsheets, it keeps the quotes in a cell
    like `"a"b`, so lines with stray quotes fall back to regex parsing.
    """
    schema = ", ".join(f"c{n} string" for n in range(width))
    parsed_df = lines_df.withColumn(
        "cells", prevent_inlining(from_csv("line", schema, {"escape": '"'}))
    )
    fallback_cells = concat(
        transform(_extract_raw_cells("line"), _unquote), lit([""] * width)
    )
    cells = when(col("line").rlike(_STANDARD_LINE_PATTERN), array("cells.*")).otherwise(
        fallback_cells
    )
    normalized_cells = transform(
        F.slice(cells, 1, width), lambda cell: fill_null(cell, "")
    )
    return parsed_df.withColumn("cells", prevent_inlining(normalized_cells))


def parse_sheet_rows(
    lines_df: DataFrame, columns: Sequence[str], header: bool = False
) -> DataFrame:
    """Parse lines into `columns`, returning one row per `file_name` and `line_no`.

    Missing cells are filled with '' and extra cells are dropped.
    """
    parsed_df = with_cells(lines_df.filter(col("line_no") >= int(header)), len(columns))
    cells = (get("cells", n).alias(name) for n, name in enumerate(columns))
    return parsed_df.select("file_name", "line_no", *cells)


def parse_report_rows(lines_df: DataFrame) -> DataFrame:
    """Return each data row with its file's `header` and a `cells` array of the same length.

    `lines_df` is evaluated several times, first to find the maximum header width.
    """
    header_lines_df = lines_df.filter("line_no = 0").withColumn(
        "width", cell_count("line")
    )
    max_width = header_lines_df.agg(F.max("width")).first()[0] or 1
    headers_df = with_cells(header_lines_df, max_width).selectExpr(
        "file_name", "slice(cells, 1, width) AS header"
    )
    data_lines_df = salted_join(
        lines_df.filter("line_no > 0"), headers_df, "file_name", spread_by="line_no"
    )
    return with_cells(data_lines_df, max_width).withColumn(
        "cells", F.slice("cells", 1, size("header"))
    )


def _read_physical_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each physical line as `text`, including its line terminator.

    Each row also has its order (`place`) within its `split` and both possible ending quote states.
    """
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    terminated_lines = regexp_extract_all(
        concat("value", lit("\n")), lit(r"[^\r\n]*+(?:\r\n?|\n)"), 0
    )
    physical_lines_df = raw_df.select(
        files.relative_path(spark, path, "_metadata.file_path").alias("file_name"),
        *named(split="_metadata.file_block_start", text=explode(terminated_lines)),
    )
    text = col("text")
    return physical_lines_df.withColumns(
        {
            "place": monotonically_increasing_id(),
            "is_blank": trimmed(text) == "",
            "if_outside": text.contains('"') & text.rlike(_UNCLOSED_QUOTE_PATTERN),
            "if_inside": ~text.contains('"')
            | concat(lit('"'), text).rlike(_UNCLOSED_QUOTE_PATTERN),
        }
    )


def _propagate_quote_state(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the columns `_starts_in_quotes` needs, computed over all preceding segments.

    A segment preserves the quote state, toggles it, or resets it to a fixed value. The current
    state is therefore that of the last reset (`settled`), or the initial state if there is none,
    adjusted for any toggles since (`swapped`).
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    toggle_count = count_if(expr("if_outside AND NOT if_inside")).over(preceding_window)
    reset_state = expr("IF(if_outside = if_inside, if_outside != swapped, NULL)")
    parity_df = segments_df.withColumn("swapped", toggle_count % 2 == 1)
    return parity_df.withColumn(
        "settled", last(reset_state, ignorenulls=True).over(preceding_window)
    )


def _starts_in_quotes(initial_state: Column) -> Column:
    return coalesce("settled", initial_state) != col("swapped")


def _resolve_split_start_states(physical_lines_df: DataFrame) -> DataFrame:
    """Return whether each split starts in quotes (`case`) and its line offset (`lines_before`)."""
    aggregations = {}
    for start_state, name in _END_STATE_COLUMNS.items():
        end_state = when(_starts_in_quotes(lit(start_state)), col("if_inside"))
        aggregations[name] = max_by(end_state.otherwise(col("if_outside")), "place")
        aggregations[f"lines_{name}"] = F.max(f"lines_{name}")
    file_window = Window.partitionBy("file_name").orderBy("split")
    splits_df = _propagate_quote_state(
        physical_lines_df.groupBy("file_name", "split").agg(*named(**aggregations)),
        file_window,
    )
    line_offset = (
        F.sum(_line_count_for_state()).over(file_window) - _line_count_for_state()
    )
    resolved_df = splits_df.withColumn("case", _starts_in_quotes(lit(False)))
    return resolved_df.select(
        "file_name", "split", "case", line_offset.alias("lines_before")
    )


def _line_count_for_state() -> Column:
    return when(col("case"), col("lines_if_inside")).otherwise(col("lines_if_outside"))


def _extract_raw_cells(line: ColumnLike) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(f",({_CELL_PATTERN})"), 1)


def _unquote(cell: Column) -> Column:
    pattern = rf'(?s)^"({_QUOTED_TEXT_PATTERN})"?(.*)'
    quoted_text = replace(regexp_extract(cell, pattern, 1), lit('""'), lit('"'))
    trailing_text = regexp_extract(cell, pattern, 2)
    return when(cell.startswith('"'), concat(quoted_text, trailing_text)).otherwise(
        cell
    )
