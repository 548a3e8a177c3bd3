"""Declarative data-quality checks.

Each check returns its violations as a DataFrame; an empty result passes.
``run_checks`` evaluates a rule set over several tables with one aggregate
per table for the row rules, plus one grouped count per uniqueness rule, and
returns one summary row per rule. Every rule is evaluated even when others fail.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from chatmart.functions.text import is_blank
from chatmart.operators.dimensions import DAY_NAMES, HOUR_CLASS_NAMES


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring in two or more rows: value, n_records."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).cast("long").alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.filter(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact comparison): value, n_records."""
    c = F.col(column)
    return (
        df.filter(c.isNotNull() & ~c.isin(*values))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).cast("long").alias("n_records"))
    )


def _out_of_range(c: Column, lo, hi) -> Column:
    return (c < lo) | (c > hi)


def check_in_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows whose value lies outside the inclusive range [lo, hi]; NULLs pass."""
    return df.filter(_out_of_range(F.col(column), lo, hi))


def check_positive_integer(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is below 1 (wholeness is not tested)."""
    return df.filter(F.col(column) < 1)


def check_not_blank(df: DataFrame, column: str) -> DataFrame:
    """Rows whose text is empty or only space, tab, LF, FF and CR."""
    return df.filter(is_blank(F.col(column)))


@dataclass(frozen=True)
class Rule:
    """One declared check on a table column.

    ``check`` is one of unique, not_null, accepted_values, in_range,
    is_positive_integer, not_blank; ``values`` and ``lo``/``hi`` are its
    parameters where it needs them.
    """

    table: str
    column: str
    check: str
    values: tuple = field(default=())
    lo: object = None
    hi: object = None


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def _row_violation(rule: Rule) -> Column:
    """Condition that marks a violating row, for row-level rules."""
    c = F.col(rule.column)
    if rule.check == "not_null":
        return c.isNull()
    if rule.check == "in_range":
        return _out_of_range(c, _lit(rule.lo), _lit(rule.hi))
    if rule.check == "is_positive_integer":
        return c < 1
    if rule.check == "not_blank":
        return is_blank(c)
    raise ValueError(f"not a row rule: {rule.check}")


RESULT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("check_name", StringType()),
        StructField("failures", LongType()),
        StructField("passed", BooleanType()),
    ]
)


def run_checks(spark: SparkSession, tables: dict[str, DataFrame], rules=None) -> DataFrame:
    """Evaluate ``rules`` over ``tables``; one row per rule with its failure count.

    Without ``rules``, the sixteen warehouse rules apply.

    For unique and accepted_values, failures count distinct offending values;
    for the other checks they count offending rows.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for rule in WAREHOUSE_RULES if rules is None else rules:
        by_table.setdefault(rule.table, []).append(rule)

    for table, table_rules in by_table.items():
        df = tables[table]
        aggs = []
        labels = []
        for i, rule in enumerate(table_rules):
            alias = f"r{i}"
            if rule.check == "unique":
                continue
            if rule.check == "accepted_values":
                c = F.col(rule.column)
                bad = F.when(c.isNotNull() & ~c.isin(*rule.values), c)
                aggs.append(F.count_distinct(bad).cast("long").alias(alias))
            else:
                aggs.append(F.count_if(_row_violation(rule)).cast("long").alias(alias))
            labels.append((alias, rule))
        if aggs:
            row = df.agg(*aggs)
            parts.append(
                row.select(
                    F.explode(
                        F.array(
                            *[
                                F.struct(
                                    F.lit(rule.table).alias("table_name"),
                                    F.lit(rule.column).alias("column_name"),
                                    F.lit(rule.check).alias("check_name"),
                                    F.col(alias).alias("failures"),
                                )
                                for alias, rule in labels
                            ]
                        )
                    ).alias("r")
                ).select("r.*")
            )
        for rule in table_rules:
            if rule.check != "unique":
                continue
            dupes = check_unique(df, rule.column).agg(F.count(F.lit(1)).cast("long").alias("failures"))
            parts.append(
                dupes.select(
                    F.lit(rule.table).alias("table_name"),
                    F.lit(rule.column).alias("column_name"),
                    F.lit(rule.check).alias("check_name"),
                    "failures",
                )
            )
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "column_name", "check_name", "failures",
        (F.col("failures") == 0).alias("passed"),
    )


# The sixteen rules that guard the warehouse dimensions and the word fact.
WAREHOUSE_RULES = (
    Rule("dim_date", "date_key", "unique"),
    Rule("dim_date", "date_key", "not_null"),
    Rule("dim_date", "week_day", "not_null"),
    Rule("dim_date", "week_day", "in_range", lo=1, hi=7),
    Rule("dim_date", "day_name", "not_null"),
    Rule("dim_date", "day_name", "accepted_values", values=DAY_NAMES),
    Rule("dim_date", "month", "in_range", lo=1, hi=12),
    Rule("dim_hour", "hour_key", "unique"),
    Rule("dim_hour", "hour_key", "not_null"),
    Rule("dim_hour", "animal_type", "not_null"),
    Rule("dim_hour", "animal_type", "accepted_values", values=HOUR_CLASS_NAMES),
    Rule("fact_word_count", "date_key", "not_null"),
    Rule("fact_word_count", "word", "not_null"),
    Rule("fact_word_count", "word", "not_blank"),
    Rule("fact_word_count", "count", "not_null"),
    Rule("fact_word_count", "count", "is_positive_integer"),
)
