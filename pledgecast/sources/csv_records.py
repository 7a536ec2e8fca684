"""Detect CSV record boundaries and parse records into fields, for two CSV dialects.

Boundaries are detected with column expressions over lines, so a file of any size can be split
across tasks. Each record is then parsed by Spark's built-in CSV parser.
"""

from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Dialect:
    """A CSV dialect: escape character, regex for quoted field content, and multiline support.

    In both dialects, a quote only starts a quoted field if it is the field's first character.
    """

    escape: str
    quoted: str
    multi_line: bool

    @property
    def field(self) -> str:
        """Regex matching a single field with no unclosed quote."""
        return rf'(?:"{self.quoted}"|(?!"))[^,]*+'


# One record per line, with backslash as the escape character. A doubled quote ends the quoting, so
# every comma after it shifts the remaining values one column to the right.
LINE_DIALECT = Dialect("\\", r'[^"\\]*+(?:\\(?s:.)?[^"\\]*+)*+', multi_line=False)

# RFC 4180: doubled quotes and quoted line breaks. Columns stay aligned, at the cost of one shuffle.
STANDARD_DIALECT = Dialect('"', r'[^"]*+(?:""[^"]*+)*+', multi_line=True)

DIALECTS = MappingProxyType({"line": LINE_DIALECT, "standard": STANDARD_DIALECT})

# Spark's parser fails at twice this many fields, so wider records are truncated before parsing.
_MAX_PARSED_FIELDS = 10_240
# The parser would treat the noncharacter U+FFFF as end of input.
_END_OF_INPUT, _REPLACEMENT = "\uffff", "\ufffd"


def fields(record: Column, schema: str, dialect: Dialect) -> Column:
    """Parse a record into the columns of ``schema``. Missing fields are null; extras are dropped.

    Returns a generator expression, so each record is parsed once regardless of how many downstream
    filters reference its fields.
    """
    truncate_pattern = rf"\A((?:{dialect.field},){{{_MAX_PARSED_FIELDS}}}+)(?s:.*)"
    is_long = F.octet_length(record) > _MAX_PARSED_FIELDS
    truncated = F.when(
        is_long, F.regexp_replace(record, truncate_pattern, "$1")
    ).otherwise(record)
    sanitized = F.replace(truncated, F.lit(_END_OF_INPUT), F.lit(_REPLACEMENT))
    return F.inline_outer(
        F.array(F.from_csv(sanitized, schema, {"escape": dialect.escape}))
    )


def is_blank(line: Column) -> Column:
    """Return whether a line contains only spaces and control characters."""
    return ~line.rlike(r"[^\x00-\x20]")


def join_records(lines: DataFrame) -> DataFrame:
    """Reassemble RFC 4180 lines into non-empty ``record`` rows with an ``is_header`` flag.

    ``lines`` must have ``file``, ``piece``, ``line_no`` and ``line`` columns, where ``piece``
    identifies a chunk of consecutive lines of any size. Each line sets, toggles or preserves the
    quote state. These transitions are composed per chunk and then across a file's chunks to find
    records that cross a chunk boundary. Their continuation lines are reassigned to the chunk where
    the record starts, so no group exceeds one chunk plus one record. An unclosed quote is closed
    at end of file.
    """
    line = F.col("line")
    non_blank = ~is_blank(F.col("line"))
    transitions = lines.withColumns(_quote_state_transitions(line))
    start_chunk = F.when(
        F.col("line_no") <= F.col("last_spilled_line"), F.col("opened_in")
    )
    owner_window = Window.partitionBy("file", "owner").orderBy("piece", "line_no")
    is_header = (
        F.col("opens_file")
        & non_blank
        & (F.count_if(non_blank).over(owner_window) == 1)
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("piece", "line_no", "line", "ends_inside"))
    )
    missing_quote = F.when(F.element_at("lines", -1)["ends_inside"], '"').otherwise("")
    record = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    return (
        transitions.join(_find_cross_chunk_records(transitions), ["file", "piece"])
        .withColumn("owner", F.coalesce(start_chunk, "piece"))
        .transform(_with_quote_states, owner_window)
        .withColumn("record_no", F.count_if(~F.col("begins_inside")).over(owner_window))
        .withColumn("is_header", is_header)
        .where(F.col("begins_inside") | ~line.isin("", "\r"))
        .groupBy("file", "owner", "record_no")
        .agg(sorted_lines.alias("lines"), F.bool_or("is_header").alias("is_header"))
        .withColumn("line", F.concat(F.array_join("lines.line", "\n"), missing_quote))
        .select(record.alias("record"), "is_header")
    )


def _quote_state_transitions(line: Column) -> dict[str, Column]:
    """Return whether a line ends inside quotes, for each possible starting quote state."""
    unclosed_quote_pattern = (
        rf'\A(?:{STANDARD_DIALECT.field},)*+"{STANDARD_DIALECT.quoted}\z'
    )
    has_quote = line.contains('"')
    return {
        "from_outside": has_quote & line.rlike(unclosed_quote_pattern),
        "from_inside": ~has_quote
        | F.concat(F.lit('"'), line).rlike(unclosed_quote_pattern),
    }


def _quote_set_and_toggle_flags() -> tuple[Column, Column]:
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    return from_outside == from_inside, from_outside & ~from_inside


def _with_quote_states(effects: DataFrame, in_order: WindowSpec) -> DataFrame:
    """Add ``begins_inside`` and ``ends_inside`` from the last set state and subsequent toggles."""
    sets_state, toggles_state = _quote_set_and_toggle_flags()
    preceding = in_order.rowsBetween(Window.unboundedPreceding, -1)
    flipped = F.col("flipped")
    last_set = F.last(
        F.when(sets_state, F.col("from_outside") != flipped), ignorenulls=True
    )
    return (
        effects.withColumn(
            "flipped", F.count_if(toggles_state).over(preceding) % 2 == 1
        )
        .withColumn(
            "begins_inside",
            F.coalesce(last_set.over(preceding), F.lit(False)) != flipped,
        )
        .withColumn(
            "ends_inside", F.expr("if(begins_inside, from_inside, from_outside)")
        )
    )


def _find_cross_chunk_records(line_transitions: DataFrame) -> DataFrame:
    """For each chunk that starts mid-record, find where that record starts and ends."""
    sets_state, toggles_state = _quote_set_and_toggle_flags()
    line_no = F.col("line_no")
    first_closing_line = F.min(F.when(~F.col("from_inside"), line_no))
    chunks = line_transitions.groupBy("file", "piece").agg(
        F.max(F.when(sets_state, F.struct(line_no, "from_outside"))).alias("last_set"),
        F.collect_list(F.when(toggles_state, line_no)).alias("flips"),
        F.isnotnull(first_closing_line).alias("can_close"),
        F.coalesce(first_closing_line, F.max(line_no)).alias("last_spilled_line"),
    )
    last_set_line = F.col("last_set.line_no")
    later_toggles = F.filter(
        "flips", lambda x: F.isnull(last_set_line) | (x > last_set_line)
    )
    chunk_transitions = {
        name: F.coalesce("last_set.from_outside", F.lit(inside))
        != (F.size(later_toggles) % 2 == 1)
        for name, inside in (("from_outside", False), ("from_inside", True))
    }
    file_window = Window.partitionBy("file").orderBy("piece")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    begins_inside = F.col("begins_inside")
    starts_record = ~begins_inside | F.col("can_close")
    start_chunk = F.max(F.when(starts_record, F.col("piece"))).over(preceding)
    return _with_quote_states(
        chunks.withColumns(chunk_transitions), file_window
    ).select(
        "file",
        "piece",
        "last_spilled_line",
        F.when(begins_inside, start_chunk).alias("opened_in"),
        (F.row_number().over(file_window) == 1).alias("opens_file"),
    )
