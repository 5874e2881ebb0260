"""A chain of data-quality rules applied in order.

Each rule sees only the rows the earlier rules kept.  The chain builds one
lazy plan; its outputs (clean rows, rejected rows, findings and per-rule
row counts) are views of the same annotated frame.  When several of them
are written, :meth:`CleaningResult.materialize` stores the annotated frame
once so that the input is not re-read per output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.rules import (DROPPED_AT, FINDING_TYPE, FINDINGS, WEIGHT, Rule,
                                        ValidateColumnTypes, q)


class CleaningChain:
    """Rules applied in order; accepts one rule or a list of rules."""

    def __init__(self, rules: Rule | list[Rule] | None = None):
        self.rules: list[Rule] = []
        if rules is not None:
            self.add(rules)

    def add(self, rules: Rule | list[Rule]) -> "CleaningChain":
        items = rules if isinstance(rules, (list, tuple)) else [rules]
        for rule in items:
            if not isinstance(rule, (Rule, ValidateColumnTypes)):
                raise TypeError(f"not a cleaning rule: {rule!r}")
            self.rules.append(rule)
        return self

    def run(self, df: DataFrame | None) -> "CleaningResult":
        if df is None:
            raise ValueError("no input DataFrame was given to the cleaning chain")
        data = list(df.columns)
        frame = df.select(*[q(c) for c in data], F.lit(1).cast("bigint").alias(WEIGHT),
                          F.lit(None).cast("int").alias(DROPPED_AT),
                          F.array().cast(FINDING_TYPE).alias(FINDINGS))
        names = []
        for position, rule in enumerate(self.rules, start=1):
            names.append(rule.name)
            if isinstance(rule, ValidateColumnTypes):
                continue
            frame = rule.annotate(frame, position)
        return CleaningResult(frame, data, names)


@dataclass
class CleaningResult:
    """Outputs of a chain run, all lazy DataFrames over one annotated frame."""

    frame: DataFrame
    columns: list[str]
    rule_names: list[str]
    observed: dict | None = None

    @property
    def clean(self) -> DataFrame:
        """Rows every rule kept, with their values as the rules left them."""
        return self.frame.where(F.col(DROPPED_AT).isNull()).select(*[q(c) for c in self.columns])

    @property
    def rejected(self) -> DataFrame:
        """Dropped rows with the rule that dropped them and how many input rows they stand for."""
        names = F.array(*[F.lit(n) for n in self.rule_names])
        return (self.frame.where(F.col(DROPPED_AT).isNotNull())
                .select(*[q(c) for c in self.columns],
                        F.element_at(names, F.col(DROPPED_AT)).alias("rejected_by"),
                        F.col(WEIGHT).alias("copies")))

    def violations(self, id_columns: list[str] | None = None) -> DataFrame:
        """One row per finding: rule, column_name, error_type, the row's ids and a count.

        ``rows`` counts the input rows a finding stands for (removed copies of
        a duplicate are counted once each).
        """
        ids = id_columns or []
        return (self.frame.where(F.size(FINDINGS) > 0)
                .select(*[q(c) for c in ids], F.col(WEIGHT).alias("rows"),
                        F.explode(FINDINGS).alias("_f"))
                .select(F.col("_f.position").alias("position"), F.col("_f.rule").alias("rule"),
                        F.col("_f.column_name").alias("column_name"),
                        F.col("_f.error_type").alias("error_type"), *[q(c) for c in ids], "rows"))

    def _count_columns(self) -> list:
        aggs = []
        d = F.col(DROPPED_AT)
        for position in range(1, len(self.rule_names) + 1):
            aggs.append(F.coalesce(F.sum(F.when(d.isNull() | (d >= position), F.col(WEIGHT))),
                                   F.lit(0)).cast("bigint").alias(f"in_{position}"))
            aggs.append(F.coalesce(F.sum(F.when(d.isNull() | (d > position), F.col(WEIGHT))),
                                   F.lit(0)).cast("bigint").alias(f"out_{position}"))
        return aggs

    def counts(self) -> DataFrame:
        """Rows entering and leaving each rule.

        After :meth:`materialize` the counts were observed while the frame was
        written, so no further pass over the data is needed; otherwise they
        come from one aggregation pass.
        """
        spark = self.frame.sparkSession
        if self.observed is not None:
            values = self.observed
            rows = [(name, p, int(values[f"in_{p}"]), int(values[f"out_{p}"]))
                    for p, name in enumerate(self.rule_names, start=1)]
            return spark.createDataFrame(
                rows, "rule string, position int, rows_in bigint, rows_out bigint")
        totals = self.frame.agg(*self._count_columns())
        rows = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(p).alias("position"),
                                  F.col(f"in_{p}").alias("rows_in"),
                                  F.col(f"out_{p}").alias("rows_out"))
                         for p, name in enumerate(self.rule_names, start=1)])
        return totals.select(F.inline(rows))

    def materialize(self, path: str) -> "CleaningResult":
        """Write the annotated frame once and continue from the stored copy.

        This also cuts the lineage, so a lost executor recomputes from the
        stored files rather than from the source.  The per-rule row counts
        are observed during the same write.
        """
        from pyspark.sql import Observation
        observation = Observation("rule_counts")
        self.frame.observe(observation, *self._count_columns()).write.mode("overwrite") \
            .parquet(path)
        spark = self.frame.sparkSession
        stored = spark.read.schema(self.frame.schema).parquet(path)
        return CleaningResult(stored, self.columns, self.rule_names, observation.get)
