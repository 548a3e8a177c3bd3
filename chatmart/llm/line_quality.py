"""Quality rules that know how often a line occurs in other documents.

A text is judged on its own first: it needs `MIN_WORDS` words, and at most half of them may
lie in repeated three-word windows. Then lines are compared within each host: a line that
too many different texts of a host share is boilerplate. It is removed everywhere but in the
document with the smallest doc_id, and a document that loses more than half of its
characters that way is rejected. Copies of one text count as one, so a group of exact copies
is not taken for boilerplate.

Everything is a DataFrame expression. Lines meet as (host, hash, text hash), which Spark
pre-aggregates, so a line that a third of all documents share costs no task more than others.

Defined results: a NULL text has no words and fails; a NULL host is a host of its own; rows
with equal doc_id are judged one by one; a table without rows gives none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line may occur in this many texts of a host, however large the host is.
LINE_TEXTS = 20
MAX_LOST_PERCENT = 50
#: Columns that the text rules add; others of these names give way to them.
FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"

_SPACE = " \t\n\x0b\f\r"
_SPACES = r"[\x20\x09-\x0D]+"


def _line_key(line: Column) -> Column:
    """Hash of a line regardless of case and outer spacing."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(_SPACE))))


def _without(text: Column, chars: str) -> Column:
    """The text without some characters; much faster than `translate` for few of them."""
    return reduce(lambda rest, char: F.replace(rest, F.lit(char), F.lit("")), chars, text)


def with_text_rules(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed."""
    columns = [c for c in docs.columns if c not in FIGURES]
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(_SPACE))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    docs = docs.withColumns({
        "_words": F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, _SPACES)),
        "_lines": lines,
        "word_chars": F.length(_without(text, _SPACE)).cast("long"),
        "n_symbols": (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long"),
    })
    word = F.col("_words")
    windows = F.transform(
        F.when(F.size(word) >= 3, F.sequence(F.lit(0), F.size(word) - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(F.xxhash64(word[i], word[i + 1], word[i + 2]).alias("window"), i.alias("at")),
    )
    docs = docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.sort_array(windows),
    }).drop("_words", "_lines")
    sorted_ = F.col("_windows")
    # Equal windows are neighbours now; each one found twice covers its three words.
    twice = F.filter(sorted_, lambda x, i: (x["window"] == F.get(sorted_, i - 1)["window"]) | (x["window"] == F.get(sorted_, i + 1)["window"]))
    starts = F.sort_array(F.transform(twice, lambda x: x["at"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words")),
        lambda sums, at: F.struct(at.alias("last"), (sums["words"] + F.least(F.lit(3), at - sums["last"])).alias("words")),
        lambda sums: sums["words"].cast("long"),
    )
    # A generator keeps later filters above it. Pushed below, they would work out the arrays
    # that the lambdas refer to once for every element.
    figures = F.struct("n_words", "word_chars", "n_symbols", "n_dup_lines", covered.alias("n_repeat_words"))
    docs = docs.select(*columns, F.inline(F.array(figures)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return docs.withColumn("base_failed", failed)


def common_lines(docs: DataFrame, host: str) -> DataFrame:
    """For each document, the keys of its lines that are boilerplate on its host.

    Returns doc_id, content (hash of the text), lines and lost_chars (their length, repeated
    lines counted once); documents without such lines get no row.
    """
    lines = F.array_distinct(F.split("text", "\n", -1))
    own = docs.where("text IS NOT NULL").select(F.col(host).alias("host"), "doc_id", F.xxhash64("text").alias("content"), F.explode(lines).alias("line"))
    own = own.where(F.btrim("line", F.lit(_SPACE)) != "").select("host", "doc_id", "content", _line_key(F.col("line")).alias("key"), F.length("line").alias("chars"))
    spread = own.groupBy("host", "key").agg(F.count_distinct("content").alias("texts"), F.min("doc_id").alias("first")).where(F.col("texts") > LINE_TEXTS)
    spread = spread.select(F.col("host").alias("of"), F.col("key").alias("common"), "first")
    found = own.join(spread, F.col("host").eqNullSafe(F.col("of")) & (F.col("key") == F.col("common")) & ~F.col("doc_id").eqNullSafe(F.col("first")))
    found = found.groupBy("doc_id", "content", "key").agg(F.max("chars").alias("chars"))
    return found.groupBy("doc_id", "content").agg(F.collect_list("key").alias("lines"), F.sum("chars").alias("lost_chars"))


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """All rows and columns of `docs` with the figures of both rule sets and `kept`.

    Takes doc_id, text and a host column. Adds what `with_text_rules` adds, common_lines
    (keys of lines to remove, or NULL), lost_percent and kept.
    """
    common = common_lines(docs, host).select(F.col("doc_id").alias("_doc_id"), F.col("content").alias("_text"), F.col("lines").alias("common_lines"), "lost_chars")
    judged = docs.drop("common_lines", "lost_chars", "lost_percent", "base_failed", "kept").join(common, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text")), "left")
    lines = F.array_distinct(F.split("text", "\n", -1))
    lost = F.when(F.col("lost_chars").isNull(), 0.0).otherwise(100 * F.col("lost_chars") / F.length(F.concat_ws("", lines)))
    judged = with_text_rules(judged.withColumn("lost_percent", lost).drop("_doc_id", "_text", "lost_chars"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("lost_percent") <= MAX_LOST_PERCENT))


def clean_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, with their own columns and without boilerplate lines."""
    judged = judge_documents(docs, host).where("kept")
    rest = F.filter(F.split("text", "\n", -1), lambda line: ~F.array_contains("common_lines", _line_key(line)))
    judged = judged.withColumn("text", F.when(F.col("common_lines").isNull(), F.col("text")).otherwise(F.concat_ws("\n", rest)))
    return judged.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)
