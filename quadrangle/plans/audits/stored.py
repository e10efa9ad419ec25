"""Data quality checks on stored tables. Parquet enforces no constraints, so these verify them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.operators.reshape import union_all
from quadrangle.operators.validation import rule_violation_conditions
from quadrangle.schema import (
    ADMISSIONS,
    COMPLETION,
    DIRECTORY,
    FACT_KEY,
    FACT_TABLES,
    FINANCIAL,
    MONEY,
    TABLES,
    TableSpec,
)
from quadrangle.sources.warehouse import read_table

# Maps each table to a finding name and the SQL condition that triggers it for each column.
PLAUSIBILITY_CHECKS = {
    FINANCIAL: (
        "negative_money",
        {c.name: f"{c.name} < 0" for c in FINANCIAL.columns if c.data_type == MONEY},
    ),
    COMPLETION: (
        "rate_out_of_range",
        {name: f"{name} < 0 OR {name} > 1" for name in COMPLETION.cells},
    ),
    ADMISSIONS: (
        "percentiles_reversed",
        {
            f"{t}25": f"{t}25 > {t}75"
            for t in ("satvr", "satmt", "actcm", "acten", "actmt")
        },
    ),
    DIRECTORY: (
        "off_the_globe",
        {"latitude": "abs(latitude) > 90", "longitud": "abs(longitud) > 180"},
    ),
}


def _run_checks(
    df: DataFrame, spec: TableSpec, checks: list[tuple[str, ...]]
) -> DataFrame:
    """Return one row per check, given as (column, rule, checked count SQL, violation count SQL)."""
    check_structs = ", ".join(
        f"named_struct('column_name', '{column}', 'rule', '{rule}', "
        f"'rows_checked', coalesce({checked_expr}, 0), 'violations', coalesce({violations_expr}, 0))"
        for column, rule, checked_expr, violations_expr in checks
    )
    totals = df.selectExpr(f"array({check_structs}) AS checks")
    return totals.selectExpr(f"'{spec.name}' AS table_name", "inline(checks)")


def check_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count violations of a table's required, length, range and allowed rules in one scan."""
    checks = [
        (
            c.name,
            rule,
            f"count({'*' if rule == 'required' else c.name})",
            f"count_if({condition})",
        )
        for c in spec.columns
        for rule, condition in rule_violation_conditions(c, c.name).items()
    ]
    return _run_checks(df, spec, checks)


def check_keys(df: DataFrame, spec: TableSpec, directory: DataFrame) -> DataFrame:
    """Count rows with duplicate keys and, for a fact table, orphan rows with no directory entry."""
    key_counts = df.groupBy(*spec.key).count()
    checks = [
        (",".join(spec.key), "unique", "sum(count)", "sum(IF(count > 1, count, 0))")
    ]
    if spec.parent:
        directory_ids = (
            directory.select("unitid").distinct().withColumn("listed", F.lit(True))
        )
        key_counts = key_counts.join(directory_ids, "unitid", "left")
        checks.append(("unitid", "listed", "sum(count)", "sum(IF(listed, 0, count))"))
    return _run_checks(key_counts, spec, checks)


def audit_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows checked and the violations of every declared constraint on the five tables."""
    tables = {spec: read_table(spark, spec, location) for spec in TABLES}
    return union_all(
        findings
        for spec, df in tables.items()
        for findings in (
            check_values(df, spec),
            check_keys(df, spec, tables[DIRECTORY]),
        )
    )


def implausible_values(spark: SparkSession, location: str) -> DataFrame:
    """Find stored values that satisfy the declared rules but fail the plausibility checks."""

    def check_table(
        spec: TableSpec, finding: str, conditions: dict[str, str]
    ) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', IF({condition}, double({name}), NULL)"
            for name, condition in conditions.items()
        )
        return (
            read_table(spark, spec, location)
            .filter(" OR ".join(conditions.values()))
            .selectExpr(
                *FACT_KEY,
                f"stack({len(conditions)}, {stack_args}) AS (column_name, value)",
            )
            .filter("value IS NOT NULL")
            .selectExpr(
                f"'{spec.name}' AS table_name",
                *FACT_KEY,
                "column_name",
                f"'{finding}' AS finding",
                "value",
            )
        )

    return union_all(
        check_table(spec, *check) for spec, check in PLAUSIBILITY_CHECKS.items()
    )


def fact_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Count the directory institutions in each combination of the four fact tables, per year.

    An interrupted load shows up as a large partial combination. The count for institutions in no
    table is the directory size minus the rest, which avoids a cross join of institutions and years.
    """
    flags = [f"in_{spec.subject}" for spec in FACT_TABLES]
    directory = read_table(spark, DIRECTORY, location).selectExpr(
        "unitid", "true AS listed"
    )
    fact_keys = union_all(
        read_table(spark, spec, location).selectExpr(*FACT_KEY, f"true AS {flag}")
        for spec, flag in zip(FACT_TABLES, flags)
    )
    combinations = (
        fact_keys.join(directory, "unitid", "left")
        .groupBy(*FACT_KEY, "listed")
        .agg(*((F.count(flag) > 0).alias(flag) for flag in flags))
        .groupBy("year", *flags)
        .agg(F.count("listed").alias("institutions"))
    )
    yearly_totals = combinations.groupBy("year").agg(
        F.collect_list(F.struct(*flags, "institutions")).alias("combinations"),
        F.sum("institutions").alias("present"),
    )
    missing_count = directory.select(F.count("*")).scalar() - F.col("present")
    empty_combination = F.struct(
        *(F.lit(False).alias(flag) for flag in flags),
        missing_count.alias("institutions"),
    )
    coverage = yearly_totals.withColumn(
        "combinations", F.array_append("combinations", empty_combination)
    )
    return coverage.select("year", F.inline("combinations")).filter("institutions > 0")
