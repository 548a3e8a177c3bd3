"""Turn export text lines into messages.

Input is a table of lines ``(source, line_no, line)`` from any number of
exports. A header line starts a message (stamp, optional sender, text); every
other line continues the message above it in the same export. Line order is
restored from ``line_no`` with chunked running values (see ``ordered``), so a
large export is spread over many tasks, and message text is assembled in two
levels (per chunk, then per message) so that no task holds a whole export.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.functions.stamps import DEFAULT_FORMATS, format_of, header_timestamp
from chatmart.functions.text import lstrip_unicode, strip_unicode
from chatmart.operators.ordered import DEFAULT_CHUNK, running_max

NO_HEADER = "no_header"
BAD_STAMP = "bad_stamp"


def classify_lines(lines: DataFrame, formats=DEFAULT_FORMATS) -> DataFrame:
    """Tag each line with the first header format it matches; NULL for continuation lines."""
    return lines.select("source", "line_no", format_of(F.col("line"), formats).alias("format"))


def _tagged(lines: DataFrame, formats=DEFAULT_FORMATS) -> DataFrame:
    fmt = format_of(F.col("line"), formats)
    return lines.select("source", "line_no", "line", fmt.alias("format"))


def _header_fields(tagged: DataFrame, formats=DEFAULT_FORMATS) -> DataFrame:
    """Header rows with stamp, sender, head and timestamp."""
    line = F.col("line")
    stamp = F.substring_index(line, " - ", 1)
    rest = line.substr(F.length(stamp) + 4, F.length(line) + 1)
    colon = F.instr(rest, ":")
    has_sender = colon > 1
    sender = F.when(has_sender, rest.substr(F.lit(1), colon - 1))
    remainder = F.when(has_sender, rest.substr(colon + 1, F.length(rest) + 1)).otherwise(rest)
    return tagged.filter(F.col("format").isNotNull()).select(
        "source",
        "line_no",
        "format",
        stamp.alias("stamp"),
        sender.alias("sender"),
        lstrip_unicode(remainder).alias("head"),
        header_timestamp(line, F.col("format"), formats).alias("timestamp"),
    )


def extract_headers(lines: DataFrame, formats=DEFAULT_FORMATS) -> DataFrame:
    """Split header lines into stamp text, optional sender and leading text."""
    return _header_fields(_tagged(lines, formats), formats).select(
        "source", "line_no", "format", "stamp", "sender", "head"
    )


def parse_timestamps(lines: DataFrame, formats=DEFAULT_FORMATS) -> DataFrame:
    """Wall-clock timestamp of every header; NULL when the stamp is impossible."""
    return _header_fields(_tagged(lines, formats), formats).select(
        "source", "line_no", "format", "stamp", "timestamp"
    )


def assign_lines(lines: DataFrame, formats=DEFAULT_FORMATS, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Every line with ``header_line``: the line number of the header it belongs to.

    Lines before an export's first header get NULL. Also adds ``format``
    and ``chunk``, the block of line numbers each line was ordered in.
    """
    tagged = _tagged(lines, formats)
    header_no = F.when(F.col("format").isNotNull(), F.col("line_no"))
    return running_max(tagged, ["source"], "line_no", header_no, "header_line", True, chunk_size, "chunk")


def _ordered_join(items):
    """Join the ``text`` of (k, text) structs in order of k."""
    return F.array_join(F.transform(F.array_sort(items), lambda x: x["text"]), "")


def _tails(assigned: DataFrame, chunk_size: int) -> DataFrame:
    """Continuation text per message: one space plus each stripped line, in line order."""
    cont = assigned.filter(F.col("format").isNull() & F.col("header_line").isNotNull()).select(
        "source",
        "header_line",
        "line_no",
        "chunk",
        F.concat(F.lit(" "), strip_unicode(F.col("line"))).alias("piece"),
    )
    per_chunk = cont.groupBy("source", "chunk", "header_line").agg(
        _ordered_join(F.collect_list(F.struct(F.col("line_no").alias("k"), F.col("piece").alias("text")))).alias("piece")
    )
    return per_chunk.groupBy("source", "header_line").agg(
        _ordered_join(F.collect_list(F.struct(F.col("chunk").alias("k"), F.col("piece").alias("text")))).alias("tail")
    )


def assemble_assigned(assigned: DataFrame, formats, continuation: str, chunk_size: int) -> DataFrame:
    """One row per header line with its assembled message text."""
    headers = _header_fields(assigned, formats)
    tails = _tails(assigned, chunk_size).withColumnRenamed("header_line", "line_no")
    joined = headers.join(tails, ["source", "line_no"], "left")
    head, tail = F.col("head"), F.col("tail")
    if continuation == "append":
        message = F.concat(head, F.coalesce(tail, F.lit("")))
    elif continuation == "overwrite":
        # Continuation text overwrites the start of the header text.
        message = F.when(tail.isNull(), head).otherwise(
            F.concat(tail, head.substr(F.length(tail) + 1, F.length(head) + 1))
        )
    else:
        raise ValueError(f"unknown continuation mode {continuation!r}")
    return joined.select("source", "line_no", "timestamp", "sender", message.alias("message"))


def assemble_messages(
    lines: DataFrame,
    formats=DEFAULT_FORMATS,
    continuation: str = "append",
    chunk_size: int = DEFAULT_CHUNK,
) -> DataFrame:
    """One row per header line, valid stamp or not: source, line_no, timestamp, sender, message.

    ``append`` adds one space and each stripped continuation line to the
    header text; ``overwrite`` lets that continuation text overwrite the
    start of the header text instead. An empty message stays empty here.
    """
    assigned = assign_lines(lines, formats, chunk_size)
    return assemble_assigned(assigned, formats, continuation, chunk_size)


def _source_status(assigned: DataFrame) -> DataFrame:
    """Per source: whether it has any header line."""
    return assigned.groupBy("source").agg(
        F.max(F.col("format").isNotNull()).alias("has_header")
    )


def audit_tagged(tagged: DataFrame, formats=DEFAULT_FORMATS) -> DataFrame:
    """Per-export audit from lines with their header format, in one aggregate.

    Line numbers are contiguous in each export, so the first header's number says how many
    lines stand before it.
    """
    is_header = F.col("format").isNotNull()
    ts = header_timestamp(F.col("line"), F.col("format"), formats)
    used = (F.max(F.when(F.col("format") == f.name, 1).otherwise(0)) for f in formats)
    before_header = F.min(F.when(is_header, F.col("line_no"))) - F.min("line_no")
    return tagged.groupBy("source").agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.count_if(is_header).cast("long").alias("n_messages"),
        reduce(add, used).cast("long").alias("n_formats"),
        F.count_if(is_header & ts.isNull()).cast("long").alias("n_bad_stamps"),
        F.coalesce(before_header, F.count(F.lit(1))).cast("long").alias("n_preamble"),
    ).withColumn("rejected", F.col("n_messages") == 0)


def audit_exports(lines: DataFrame, formats=DEFAULT_FORMATS) -> DataFrame:
    """Per export: lines, messages, formats used, bad stamps, preamble lines and rejection."""
    return audit_tagged(_tagged(lines, formats), formats)


def quarantine_assigned(assigned: DataFrame, formats) -> DataFrame:
    """Held-back lines with their reason, from lines already assigned to headers."""
    bad_headers = (
        assigned.filter(F.col("format").isNotNull())
        .filter(header_timestamp(F.col("line"), F.col("format"), formats).isNull())
        .select("source", F.col("line_no").alias("header_line"))
    )
    bad = assigned.join(bad_headers, ["source", "header_line"], "left_semi").select(
        "source", "line_no", F.lit(BAD_STAMP).alias("reason")
    )
    # One row per export at most, so that the lines of a large one are not gathered in one task.
    headerless = F.broadcast(_source_status(assigned).filter(~F.col("has_header")).select("source"))
    orphan = assigned.join(headerless, "source", "left_semi").select(
        "source", "line_no", F.lit(NO_HEADER).alias("reason")
    )
    return bad.unionByName(orphan)


def quarantine_lines(lines: DataFrame, formats=DEFAULT_FORMATS, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Export lines held back from the chats table: (source, line_no, reason).

    'no_header' for every line of an export without a header line;
    'bad_stamp' for a header with an impossible stamp and its continuation lines.
    """
    return quarantine_assigned(assign_lines(lines, formats, chunk_size), formats)


def chats_from_assigned(assigned: DataFrame, formats=DEFAULT_FORMATS, continuation: str = "append",
                        chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Messages with a valid stamp from assigned lines; an empty message becomes NULL."""
    messages = assemble_assigned(assigned, formats, continuation, chunk_size)
    return messages.filter(F.col("timestamp").isNotNull()).select(
        "source", "line_no", "timestamp", "sender",
        F.when(F.col("message") != "", F.col("message")).alias("message"),
    )


def parse_chats(
    lines: DataFrame,
    formats=DEFAULT_FORMATS,
    continuation: str = "append",
    chunk_size: int = DEFAULT_CHUNK,
    strict: bool = False,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse exports into (messages, quarantine, audit).

    messages: one row per header with a valid stamp, in exports with at least
    one header: source, line_no, timestamp, sender, message (empty becomes
    NULL). Lines before an export's first header are dropped. The three
    results share one assignment of lines to headers. With ``strict``, the
    checks of ``parse_chats_strict`` run first and raise ``ExportError``.
    """
    if strict:
        check_exports(lines, formats)
    assigned = assign_lines(lines, formats, chunk_size)
    return (
        chats_from_assigned(assigned, formats, continuation, chunk_size),
        quarantine_assigned(assigned, formats),
        audit_tagged(assigned, formats),
    )


def export_problems(lines: DataFrame, formats=DEFAULT_FORMATS) -> DataFrame:
    """Exports that strict parsing rejects: (source, problem), one row per source and problem."""
    audit = audit_exports(lines, formats)
    return audit.filter((F.col("n_messages") == 0) | (F.col("n_bad_stamps") > 0)).select(
        "source",
        F.when(F.col("n_messages") == 0, F.lit(NO_HEADER)).otherwise(F.lit(BAD_STAMP)).alias("problem"),
    )


class ExportError(ValueError):
    """Raised by strict parsing when an export cannot be parsed whole."""


def parse_chats_strict(lines: DataFrame, formats=DEFAULT_FORMATS, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Parse exports, failing before any write if any export cannot be parsed whole.

    Raises ``ExportError`` naming offending sources when the input has no
    lines, an export has no header line, or a header stamp is impossible.
    """
    check_exports(lines, formats)
    chats, _, _ = parse_chats(lines, formats, "append", chunk_size)
    return chats


def check_exports(lines: DataFrame, formats=DEFAULT_FORMATS) -> None:
    """Raise ``ExportError`` naming offending exports unless every export parses whole."""
    if lines.isEmpty():
        raise ExportError("no export lines to parse")
    problems = export_problems(lines, formats)
    first = problems.orderBy("source").limit(5).collect()
    if first:
        listed = ", ".join(f"{r['source']} ({r['problem']})" for r in first)
        raise ExportError(f"{problems.count()} exports cannot be parsed, the first of them: {listed}")


def out_of_order_stamps(chats: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Messages stamped earlier than an earlier message of the same export.

    ``chats`` are parsed messages with source and line_no. Returns source,
    line_no, timestamp, max_earlier and lag_minutes (whole minutes, >= 1).
    """
    with_prev = running_max(
        chats.select("source", "line_no", "timestamp"),
        ["source"], "line_no", F.col("timestamp"), "max_earlier", False, chunk_size,
    )
    late = with_prev.filter(F.col("timestamp") < F.col("max_earlier"))
    return late.select(
        "source", "line_no", "timestamp", "max_earlier",
        F.timestamp_diff("MINUTE", F.col("timestamp"), F.col("max_earlier")).cast("long").alias("lag_minutes"),
    )
