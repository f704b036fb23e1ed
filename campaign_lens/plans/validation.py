"""Validation jobs: run the stored rules, log the failures, summarize the log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from campaign_lens.operators import validation as V
from campaign_lens.session import new_run_dir
from campaign_lens.sources.scan import load_table, load_tables

# Tables the stored rules may read, registered under their own names.
RULE_TABLES = ("members", "cascade_filters", "placements", "campaigns", "employer_disaffiliations")
DEFAULT_PERIOD = 202406
DEFAULT_RUN_AT = dt.datetime(2024, 7, 1, 6, 0, 0)


def rule_inputs(spark: SparkSession, base_dir: str):
    return load_table(spark, base_dir, "validation_rules"), load_tables(spark, base_dir, RULE_TABLES)


def run_validations_job(spark: SparkSession, base_dir: str, period: int = DEFAULT_PERIOD) -> DataFrame:
    """Status and violation count of every stored rule for ``period``."""
    rules, tables = rule_inputs(spark, base_dir)
    return V.run_validations(spark, rules, tables, period)


def log_validation_errors_job(spark: SparkSession, base_dir: str, period: int = DEFAULT_PERIOD,
                              run_at: dt.datetime = DEFAULT_RUN_AT, log_path: str | None = None) -> DataFrame:
    """Append the period's failing rules to the validation error log and return the appended rows."""
    rules, tables = rule_inputs(spark, base_dir)
    results = V.run_validations(spark, rules, tables, period)
    path = log_path or new_run_dir(spark, "validation_errors")
    V.log_validation_errors(results, period, run_at, path)
    return spark.read.schema(V.ERROR_LOG_SCHEMA).parquet(path)


def monthly_schedule(year: int = 2024, hour: int = 6, extra=((202406, dt.datetime(2024, 7, 15, 6, 0, 0)),)):
    """One run per month of ``year`` on the first day of the next month, plus ``extra`` reruns."""
    runs = []
    for m in range(1, 13):
        nxt = dt.datetime(year + (m // 12), m % 12 + 1, 1, hour, 0, 0)
        runs.append((year * 100 + m, nxt))
    return runs + list(extra)


def validation_history_job(spark: SparkSession, base_dir: str, runs=None, log_path: str | None = None) -> DataFrame:
    """Run the rules on a schedule, append each run's failures to the log, and summarize the log."""
    rules, tables = rule_inputs(spark, base_dir)
    runs = runs or monthly_schedule()
    results = V.run_validation_rounds(spark, rules, tables, runs)
    path = log_path or new_run_dir(spark, "validation_errors")
    V.validation_error_rows(results).write.mode("append").parquet(path)
    return V.validation_history(spark.read.schema(V.ERROR_LOG_SCHEMA).parquet(path))
