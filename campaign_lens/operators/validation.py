"""Stored validation rules: run them, log failures and summarize the log.

A rule's ``Consulta`` is Spark SQL over registered tables that returns the
offending rows, with ``:period`` bound as a named parameter. Each rule is
wrapped as a subquery of a count, so a command (``DROP``, ``INSERT``, ...)
does not parse and the rule only ever reads; the count hashes every returned
column, so the rows are really produced. Rules are trusted configuration,
not a sandbox. All counts of a run execute as one Spark job; only if that job
fails are the rules re-run one by one to isolate the failing ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from py4j.protocol import Py4JError, Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT_SCHEMA = "Codigo string, Descripcion string, n_violations bigint, status string"
RUN_RESULT_SCHEMA = "Periodo int, FechaEjecucion timestamp_ntz, Codigo string, Descripcion string, n_violations bigint, status string"
ERROR_LOG_SCHEMA = "Periodo int, FechaEjecucion timestamp_ntz, Descripcion string"


def register_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def _count_query(spark: SparkSession, sql: str, period) -> DataFrame:
    body = sql.strip().rstrip(";")
    # Measuring every row's text makes Spark compute all its columns, so a rule whose
    # rows cannot be produced (a division by zero, say) is an error, not a count.
    wrapped = f"SELECT count_if(length(h) > 0) AS n FROM (SELECT CAST(struct(*) AS STRING) AS h FROM (\n{body}\n) AS rule_rows) AS hashed"
    args = {"period": period} if ":period" in body else None
    return spark.sql(wrapped, args=args) if args else spark.sql(wrapped)


def _is_query_fault(exc: PySparkException | Py4JJavaError) -> bool:
    """Whether the query or its data caused the error.

    Spark then names a condition, or a function that the query calls has thrown. A
    lost executor or a full disk shows neither and is no rule's fault.
    """
    if isinstance(exc, PySparkException):
        return bool(exc.getCondition())
    cause = exc.java_exception
    while cause is not None:
        if cause.getClass().getSimpleName() == "InvocationTargetException":
            return True
        try:
            if cause.getCondition():
                return True
        except Py4JError:  # not one of Spark's own errors
            pass
        cause = cause.getCause()
    return False


def _run_all(spark: SparkSession, jobs: list[tuple[int, DataFrame]]) -> dict[int, int]:
    """Counts of all prepared rules in one job; on failure, one job per rule."""
    if not jobs:
        return {}
    union = None
    for i, q in jobs:
        part = q.select(F.lit(i).alias("i"), F.col("n").cast("bigint").alias("n"))
        union = part if union is None else union.unionByName(part)
    try:
        return {r["i"]: r["n"] for r in union.collect()}
    except (PySparkException, Py4JJavaError):
        out = {}
        for i, q in jobs:
            try:
                out[i] = q.first()["n"]
            except (PySparkException, Py4JJavaError) as exc:
                if not _is_query_fault(exc):
                    raise
                out[i] = None
        return out


def run_validation_rounds(
    spark: SparkSession, rules: DataFrame, tables: Mapping[str, DataFrame], runs: list[tuple[int, dt.datetime]]
) -> DataFrame:
    """Run every rule for each (period, run time) in ``runs``.

    Returns one row per run and rule: period, run time, code, description,
    violation count (null unless pass or fail) and status: ``skipped`` (no
    query), ``error`` (does not parse, resolve or run), ``pass`` or ``fail``.
    Repeated and null codes are separate rules.
    """
    register_tables(spark, tables)
    # Rules are configuration: a short list of query texts.
    rule_rows = rules.select("Codigo", "Descripcion", "Consulta").collect()
    # A query text runs once per distinct binding: rules that do not use
    # :period give the same count in every run of the schedule.
    prepared, results, query_keys, failed = [], [], {}, set()
    for r_i, (period, run_at) in enumerate(runs):
        for q_i, rule in enumerate(rule_rows):
            key = (r_i, q_i)
            text = rule["Consulta"]
            if text is None:
                results.append((key, "skipped"))
                continue
            binding = (text, period if ":period" in text else None)
            if binding not in query_keys and binding not in failed:
                try:
                    prepared.append((len(query_keys), _count_query(spark, text, period)))
                    query_keys[binding] = len(query_keys)
                except PySparkException:
                    failed.add(binding)
            results.append((key, "error" if binding in failed else ("query", query_keys[binding])))
    counts = _run_all(spark, prepared)
    out = []
    for (r_i, q_i), status in results:
        period, run_at = runs[r_i]
        rule = rule_rows[q_i]
        n = None
        if isinstance(status, tuple):
            n = counts.get(status[1])
            status = "error" if n is None else ("pass" if n == 0 else "fail")
        out.append((int(period), run_at, rule["Codigo"], rule["Descripcion"], n, status))
    return spark.createDataFrame(out, RUN_RESULT_SCHEMA)


def run_validations(spark: SparkSession, rules: DataFrame, tables: Mapping[str, DataFrame], period) -> DataFrame:
    """One row per rule for one period: code, description, violations and status."""
    res = run_validation_rounds(spark, rules, tables, [(period, None)])
    return res.select("Codigo", "Descripcion", "n_violations", "status")


def validation_error_rows(results: DataFrame, period=None, run_at=None) -> DataFrame:
    """Log rows for the failed and broken rules of a run: ``<Codigo>: <Descripcion>``.

    ``results`` carries ``Periodo`` and ``FechaEjecucion`` (from
    :func:`run_validation_rounds`) unless both are given here.
    """
    r = results
    if period is not None:
        r = r.withColumn("Periodo", F.lit(int(period)).cast("int"))
    if run_at is not None:
        r = r.withColumn("FechaEjecucion", F.lit(run_at).cast("timestamp_ntz"))
    return r.where(F.col("status").isin("fail", "error")).select(
        F.col("Periodo").cast("int"),
        F.col("FechaEjecucion").cast("timestamp_ntz"),
        F.concat(F.coalesce("Codigo", F.lit("")), F.lit(": "), F.coalesce("Descripcion", F.lit(""))).alias("Descripcion"),
    )


def log_validation_errors(results: DataFrame, period, run_at, path: str | None = None) -> DataFrame:
    """Append the failures of a run to the error log at ``path`` (when given) and return them.

    The log has no key: appending the same run again adds the same rows again.
    """
    rows = validation_error_rows(results, period, run_at)
    if path is not None:
        rows.write.mode("append").parquet(path)
    return rows


def validation_history(errors: DataFrame) -> DataFrame:
    """Per period and description: failing runs, first and last failing run time."""
    return errors.groupBy("Periodo", "Descripcion").agg(
        F.count_distinct("FechaEjecucion").cast("bigint").alias("failing_runs"),
        F.min("FechaEjecucion").alias("first_run"),
        F.max("FechaEjecucion").alias("last_run"),
    )
