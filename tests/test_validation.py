"""Stored rules: passing, failing, empty, broken and command rules; the error log and its history."""

from __future__ import annotations

import datetime as dt

from campaign_lens.operators import validation as V

RULES = "Codigo string, Descripcion string, Consulta string"


def test_rule_statuses(spark):
    t = spark.createDataFrame([(202406, 1), (202406, None), (202405, None)], "Periodo int, Afiliado_Rut int")
    # Rules made up for the test, including broken and command texts.
    rules = spark.createDataFrame([
        ("R1", "sin id", "select * from m where Periodo = :period and Afiliado_Rut is null"),
        ("R2", "nunca", "select * from m where 1 = 0;"),
        ("R3", None, None),
        ("R4", "rota", "select top 10 * from dbo.x with (nolock)"),
        ("R5", "tabla", "select * from no_such_table"),
        ("R6", "comando", "drop table m"),
        ("R7", "falla al correr", "select cast('x' as int) from m"),
        (None, "sin codigo", "select * from m"),
    ], RULES)
    res = {(r["Codigo"], r["Descripcion"]): (r["status"], r["n_violations"]) for r in V.run_validations(spark, rules, {"m": t}, 202406).collect()}
    assert res == {("R1", "sin id"): ("fail", 1), ("R2", "nunca"): ("pass", 0), ("R3", None): ("skipped", None),
                   ("R4", "rota"): ("error", None), ("R5", "tabla"): ("error", None), ("R6", "comando"): ("error", None),
                   ("R7", "falla al correr"): ("error", None), (None, "sin codigo"): ("fail", 3)}
    assert spark.table("m").count() == 3
    log = V.log_validation_errors(V.run_validations(spark, rules, {"m": t}, 202406), 202406, dt.datetime(2024, 7, 1, 6))
    assert sorted(r["Descripcion"] for r in log.collect()) == sorted(
        ["R1: sin id", "R4: rota", "R5: tabla", "R6: comando", "R7: falla al correr", ": sin codigo"])


def test_rules_that_fail_on_stored_rows(spark, tmp_dir):
    """Each broken rule is an error of its own; the rules beside it still report."""
    spark.createDataFrame([(1, 0, "x"), (2, 1, "{bad")], "id int, a int, s string").write.parquet(f"{tmp_dir}/t")
    # Rules made up for the test: each reads the table, and all but two fail while running.
    queries = {
        "division": "SELECT 1 / a FROM t", "raised": "SELECT raise_error('stop') FROM t", "index": "SELECT array(1, 2)[a + 5] FROM t",
        "date": "SELECT to_date(s, 'yyyy-MM-dd') FROM t", "subquery": "SELECT (SELECT id FROM t) FROM t",
        "json": "SELECT from_json(s, 'a int', map('mode', 'FAILFAST')) FROM t",
        "reflect": "SELECT reflect('java.lang.Integer', 'parseInt', s) FROM t",
        "fail": "SELECT NULL FROM t", "pass": "SELECT * FROM t WHERE id > 5",
    }
    rules = spark.createDataFrame([(k, k, q) for k, q in queries.items()], RULES)
    res = {r["Codigo"]: (r["status"], r["n_violations"]) for r in
           V.run_validations(spark, rules, {"t": spark.read.parquet(f"{tmp_dir}/t")}, 202406).collect()}
    assert res == {k: ("error", None) for k in queries} | {"fail": ("fail", 2), "pass": ("pass", 0)}


def test_history_counts_runs(spark):
    errors = spark.createDataFrame([
        (202406, dt.datetime(2024, 7, 1, 6), "A: x"), (202406, dt.datetime(2024, 7, 15, 6), "A: x"),
        (202406, dt.datetime(2024, 7, 15, 6), "A: x"), (202405, dt.datetime(2024, 6, 1, 6), "B: y")], V.ERROR_LOG_SCHEMA)
    h = {(r["Periodo"], r["Descripcion"]): (r["failing_runs"], r["first_run"].day, r["last_run"].day) for r in V.validation_history(errors).collect()}
    assert h == {(202406, "A: x"): (2, 1, 15), (202405, "B: y"): (1, 1, 1)}
