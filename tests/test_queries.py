"""Jobs over the small test tables: reference SQL and warehouse invariants."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from kassenwerk import jobs
from kassenwerk.oracle import oracle_queries
from kassenwerk.sources.tables import INPUT_TABLES


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _duck(folder, sql):
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con.execute(sql).fetchall()


def _norm(rows):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in rows)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_matches_reference_sql(spark, folder, name):
    want = _duck(folder, oracle_queries()[name])
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    assert _norm(got) == _norm(want)


def test_fact_matches_staging(spark, folder):
    staged = jobs.stage_sales(spark, folder)
    fact = jobs.load_fact_sales(spark, folder)
    assert fact.count() == staged.count()
    assert fact.select("sale_key").distinct().count() == fact.count()
    assert jobs.sales_enriched(spark, folder).count() == fact.count()


def test_checks_pass(spark, folder):
    orphans = jobs.check_orphans(spark, folder).collect()
    assert all(r["passed"] for r in orphans)
    recon = {r["check_name"]: r["passed"] for r in jobs.check_reconciliation(spark, folder).collect()}
    assert recon == {k: True for k in recon}


def test_sale_keys_are_stable(spark, folder):
    issued = spark.read.parquet(os.path.join(folder, "fact_keys.parquet"))
    keys = jobs.assign_sale_keys(spark, folder)
    kept = keys.filter(~F.col("is_new")).join(issued, "transaction_id")
    assert kept.filter(keys.sale_key != issued.sale_key).count() == 0
    top = issued.agg(F.max("sale_key")).first()[0]
    assert keys.filter(F.col("is_new") & (F.col("sale_key") <= top)).count() == 0


def test_calendar(spark, folder):
    cal = jobs.dim_date(spark, folder)
    assert cal.count() == 1097
    row = cal.filter(F.col("date_key") == 20240101).first()
    assert row["holiday_name"] == "Neujahr" and row["day_of_week"] == 1
    assert jobs.holiday_calendar(spark, folder).count() == 39


def test_revenue_by_store_sums_to_net(spark, folder):
    by_store = jobs.revenue_by_store(spark, folder).agg(F.sum("net_revenue")).first()[0]
    net = jobs.net_revenue(spark, folder).agg(F.sum("total_amount")).first()[0]
    assert by_store == net


def test_no_python_in_plans(spark, folder):
    for name in ("stage_sales", "load_fact_sales", "revenue_by_store", "profile_dependencies"):
        plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_scan_prunes_columns(spark, folder):
    plan = jobs.type_booleans(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<discount_applied:string,source_file:string,source_line:bigint>" in plan


def test_approx_cardinality_within_bound(spark, folder):
    exact = {r["column_name"]: r["distinct_values"] for r in jobs.profile_cardinality(spark, folder).collect()}
    approx = {r["column_name"]: r["estimated_distinct"] for r in jobs.approx_profile_cardinality(spark, folder).collect()}
    assert set(approx) == set(exact)
    for c, n in exact.items():
        if n <= 1000:
            assert approx[c] == n, c
        else:
            assert abs(approx[c] - n) <= 0.05 * n, c
