"""Data-quality rules.

A rule inspects rows that earlier rules kept.  Row rules are column
expressions, so a whole chain runs as one projection inside whole-stage
code generation; only duplicate removal needs a shuffle.  Each finding
names the rule, the column and an error type; findings and dropped rows
stay distributed as DataFrames.

Rules evaluate on a working frame that carries three helper columns:

* ``_weight``: how many input rows the row stands for (removed duplicate
  copies are folded into one row with their count),
* ``_dropped_at``: position of the rule that dropped the row, or null,
* ``_findings``: array of ``struct(position, rule, column_name, error_type)``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DoubleType, FloatType, StringType, StructField,
                               StructType, _parse_datatype_string)

WEIGHT = "_weight"
DROPPED_AT = "_dropped_at"
FINDINGS = "_findings"
HELPERS = [WEIGHT, DROPPED_AT, FINDINGS]

FINDING_TYPE = "array<struct<position:int,rule:string,column_name:string,error_type:string>>"

# Error types written in findings.
MISSING_VALUE = "missing_value"
NEGATIVE_VALUE = "negative_value"
REGEX_MISMATCH = "regex_mismatch"
INVALID_DATE = "invalid_date"
DUPLICATE_ROW = "duplicate_row"
SELF_TRANSFER = "self_transfer"
TYPE_MISMATCH = "type_mismatch"


def q(name: str) -> Column:
    """A column by its exact name, even when the name holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def _is_float(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (DoubleType, FloatType))


def _missing(df: DataFrame, column: str) -> Column:
    """True where the value is absent: null, or NaN for floating-point columns."""
    c = q(column)
    return (c.isNull() | F.isnan(c)) if _is_float(df, column) else c.isNull()


def _finding(position: int, rule: str, column: str | None, error_type: str) -> Column:
    return F.struct(F.lit(position).alias("position"), F.lit(rule).alias("rule"),
                    F.lit(column).cast("string").alias("column_name"),
                    F.lit(error_type).alias("error_type"))


@dataclass
class Check:
    """One failure test of a row rule: ``fails`` must be true or false, never null."""

    column: str | None
    fails: Column
    error_type: str


class Rule:
    """Base class; subclasses produce findings and decide which rows to drop."""

    name = "rule"

    def annotate(self, frame: DataFrame, position: int) -> DataFrame:
        raise NotImplementedError

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the rule alone to a plain DataFrame and return the kept rows."""
        from ledgerlake.operators.cleaning import CleaningChain
        return CleaningChain([self]).run(df).clean


class RowRule(Rule):
    """A rule judged row by row.

    ``report`` is ``"each"`` to report every failing check of a row, or
    ``"first"`` to report only the first failing check in column order.
    ``drops`` says whether a failing row leaves the data.  ``replace`` maps
    columns to new values for the rows the rule sees.
    """

    report = "each"
    drops = True

    def checks(self, df: DataFrame) -> list[Check]:
        raise NotImplementedError

    def replacements(self, df: DataFrame) -> dict[str, Column]:
        return {}

    def annotate(self, frame: DataFrame, position: int) -> DataFrame:
        checks = self.checks(frame)
        active = F.col(DROPPED_AT).isNull()
        flagged = [F.when(F.coalesce(c.fails, F.lit(False)),
                          _finding(position, self.name, c.column, c.error_type))
                   for c in checks]
        if not flagged:
            return frame
        if self.report == "first":
            new = F.array_compact(F.array(F.coalesce(*flagged)))
        else:
            new = F.array_compact(F.array(*flagged))
        any_fail = reduce(lambda a, b: a | b,
                          [F.coalesce(c.fails, F.lit(False)) for c in checks])
        out = frame.withColumn(FINDINGS, F.when(active, F.concat(F.col(FINDINGS), new))
                               .otherwise(F.col(FINDINGS)))
        if self.drops:
            out = out.withColumn(DROPPED_AT, F.when(active & any_fail, F.lit(position))
                                 .otherwise(F.col(DROPPED_AT)))
        for column, value in self.replacements(frame).items():
            # Rows dropped earlier keep their value, converted without failing.
            kind = frame.select(value.alias("_v")).schema["_v"].dataType
            out = out.withColumn(column, F.when(active, value)
                                 .otherwise(q(column).try_cast(kind)))
        return out


class DropDuplicates(Rule):
    """Keep one row of each group equal in ``columns`` (default: all data columns).

    Null equals null and NaN equals NaN, as in Spark grouping.  The removed
    copies are folded into one row carrying their count and one
    ``duplicate_row`` finding per copy.  Rows differing in any of ``columns`` stay.
    """

    name = "drop_duplicates"

    def __init__(self, columns: list[str] | None = None):
        self.columns = columns

    def annotate(self, frame: DataFrame, position: int) -> DataFrame:
        data = [c for c in frame.columns if c not in HELPERS]
        keys = self.columns or data
        others = [c for c in data if c not in keys]
        active = frame.where(F.col(DROPPED_AT).isNull())
        passive = frame.where(F.col(DROPPED_AT).isNotNull())
        # Earlier findings depend only on a row's values, so copies carry equal
        # findings and they can join the grouping key.  With every data column
        # as key the only aggregate is a sum, which keeps this a hash
        # aggregation with map-side partial sums: a hot group never travels as
        # many rows.
        grouped = active.groupBy(*[q(c) for c in data], F.col(FINDINGS)).agg(F.sum(WEIGHT).alias("_copies"))
        # On some columns only, a row stays if the rest of it is the least of its
        # group; all others go as they are, with their own values and findings.
        stays = F.lit(True)
        if others:
            rest = F.struct(*[q(c) for c in others], F.col(FINDINGS))
            least = grouped.groupBy(*[q(c).alias(f"_key{n}") for n, c in enumerate(keys)]).agg(F.min(rest).alias("_least"))
            same = reduce(lambda a, b: a & b, [q(c).eqNullSafe(F.col(f"_key{n}")) for n, c in enumerate(keys)])
            grouped = grouped.join(least, same)
            stays = rest.eqNullSafe(F.col("_least"))
        dup = _finding(position, self.name, None, DUPLICATE_ROW)
        variants = F.array(
            F.struct(F.when(stays, 1).otherwise(0).cast("bigint").alias("w"), F.lit(None).cast("int").alias("d"),
                     F.col(FINDINGS).alias("f")),
            F.struct((F.col("_copies") - F.when(stays, 1).otherwise(0)).cast("bigint").alias("w"),
                     F.lit(position).alias("d"),
                     F.concat(F.col(FINDINGS), F.array(dup)).alias("f")))
        cols = [q(c) for c in data]
        folded = (grouped.select(*cols, F.explode(variants).alias("_v"))
                  .where(F.col("_v.w") > 0)
                  .select(*cols, F.col("_v.w").alias(WEIGHT), F.col("_v.d").alias(DROPPED_AT),
                          F.col("_v.f").alias(FINDINGS)))
        return folded.unionByName(passive.select(*cols, *HELPERS))


class DropMissing(RowRule):
    """Drop rows with a null (or NaN, for floating point) in any listed column.

    Reports one ``missing_value`` finding per row and missing column.
    """

    name = "drop_missing"

    def __init__(self, columns: list[str] | None = None):
        self.columns = columns

    def checks(self, df):
        cols = self.columns or [c for c in df.columns if c not in HELPERS]
        return [Check(c, _missing(df, c), MISSING_VALUE) for c in cols]


class KeepPositive(RowRule):
    """Keep rows where every listed column is above zero; zero fails too.

    Only the first failing column of a row is reported: ``missing_value`` for
    null, ``negative_value`` for a number at or below zero.  NaN orders above
    every number and therefore passes.
    """

    name = "keep_positive"
    report = "first"

    def __init__(self, columns: list[str]):
        self.columns = columns

    def checks(self, df):
        out = []
        for c in self.columns:
            out.append(Check(c, q(c).isNull(), MISSING_VALUE))
            out.append(Check(c, q(c) <= 0, NEGATIVE_VALUE))
        return out


class ValidateRegex(RowRule):
    """Keep rows where each column contains a match of its Java regular expression.

    The pattern is searched, not anchored, unless it anchors itself.  Only
    the first failing column is reported; null reports ``missing_value``.
    """

    name = "validate_regex"
    report = "first"

    def __init__(self, patterns: dict[str, str], error_type: str = REGEX_MISMATCH,
                 drops: bool = True):
        self.patterns = patterns
        self.error_type = error_type
        self.drops = drops

    def checks(self, df):
        out = []
        for c, pattern in self.patterns.items():
            out.append(Check(c, q(c).isNull(), MISSING_VALUE))
            out.append(Check(c, ~q(c).rlike(pattern), self.error_type))
        return out


class ValidateDates(RowRule):
    """Replace date text with a DATE; unparsable values become null and the row stays.

    Each non-null value that fails is reported as ``invalid_date``.
    """

    name = "validate_dates"
    drops = False

    def __init__(self, columns: list[str], date_format: str = "yyyy-MM-dd"):
        self.columns = columns
        self.date_format = date_format

    def _parsed(self, column: str) -> Column:
        from ledgerlake.functions.times import strict_date
        return strict_date(q(column), self.date_format)

    def checks(self, df):
        return [Check(c, q(c).isNotNull() & self._parsed(c).isNull(), INVALID_DATE)
                for c in self.columns]

    def replacements(self, df):
        return {c: self._parsed(c) for c in self.columns}


class RejectSelfTransfers(RowRule):
    """Drop rows whose two party columns are both present and equal (exact text)."""

    name = "reject_self_transfers"

    def __init__(self, left: str = "sender_id", right: str = "receiver_id"):
        self.left, self.right = left, right

    def checks(self, df):
        same = q(self.left).isNotNull() & (q(self.left) == q(self.right))
        return [Check(self.left, same, SELF_TRANSFER)]


class ExpressionRule(RowRule):
    """A user rule from a boolean ``Column`` that is true where a row passes.

    A null value of ``column`` reports ``missing_value``; any other failure
    reports ``error_type``.
    """

    report = "first"

    def __init__(self, name: str, column: str, passes: Column, error_type: str,
                 drops: bool = True):
        self.name = name
        self.column = column
        self.passes = passes
        self.error_type = error_type
        self.drops = drops

    def checks(self, df):
        return [Check(self.column, q(self.column).isNull(), MISSING_VALUE),
                Check(self.column, ~self.passes, self.error_type)]


def _as_type(value: DataType | str) -> DataType:
    return value if isinstance(value, DataType) else _parse_datatype_string(value)


@dataclass
class ValidateColumnTypes:
    """Compare declared column types with expected ones; reads no data.

    Only columns present both in the frame and in ``expected`` are checked.
    Types may be given as ``DataType`` values or SQL names such as
    ``"DECIMAL(18,2)"``.
    """

    expected: dict[str, DataType | str]
    name: str = field(default="validate_types")

    def mismatches(self, df: DataFrame) -> list[tuple[str, str, str]]:
        out = []
        for column in df.columns:
            if column in HELPERS or column not in self.expected:
                continue
            want = _as_type(self.expected[column])
            have = df.schema[column].dataType
            if want != have:
                out.append((column, want.simpleString().upper(), have.simpleString().upper()))
        return out

    def report(self, df: DataFrame) -> DataFrame:
        """One row per mismatching column: column_name, expected_type, actual_type."""
        schema = StructType([StructField("column_name", StringType()),
                             StructField("expected_type", StringType()),
                             StructField("actual_type", StringType())])
        return df.sparkSession.createDataFrame(self.mismatches(df), schema)

    def transform(self, df: DataFrame) -> DataFrame:
        return df


__all__ = ["Rule", "RowRule", "Check", "DropDuplicates", "DropMissing", "KeepPositive",
           "ValidateRegex", "ValidateDates", "RejectSelfTransfers", "ExpressionRule",
           "ValidateColumnTypes"]
