"""Stored steps of a load, the SQL names that follow them, and jobs that notice new input."""

import os
import shutil
from dataclasses import replace

import pytest

from kassenwerk import jobs
from kassenwerk.plans import catalog

REPORTS = {
    "revenue_by_store": """
        SELECT district_name, store_name, store_type, COUNT(DISTINCT transaction_id), CAST(SUM(total_amount) AS DECIMAL(38,2))
        FROM vw_net_revenue GROUP BY ALL""",
    "revenue_by_segment": """
        SELECT IF(is_walk_in, 'Walk-in / Guest', loyalty_status) AS segment, COUNT(*), CAST(SUM(total_amount) AS DECIMAL(38,2)),
            CAST(ROUND(CAST(SUM(total_amount) AS DECIMAL(28,2)) / COUNT(total_amount), 2) AS DECIMAL(38,2))
        FROM VW_Net_Revenue GROUP BY segment""",
    "return_rate_by_category": """
        SELECT category, COUNT_IF(transaction_status = 'Completed'), COUNT_IF(transaction_status = 'Returned'),
            CAST(ROUND(CAST(COUNT_IF(transaction_status = 'Returned') AS DECIMAL(20,0)) * 100 / CAST(COUNT(*) AS DECIMAL(20,0)), 2)
                AS DECIMAL(10,2))
        FROM vw_sales_enriched GROUP BY category""",
}


def rows(df):
    return sorted(map(lambda r: str(tuple(r)), df.collect()))


def test_jobs_notice_new_input_and_ask_for_a_salt(spark, data_dir, tmp_path):
    folder = str(tmp_path / "inputs")
    shutil.copytree(f"{data_dir}/sf0.001", folder)
    os.chmod(folder, 0o755)
    files = jobs.header_drift(spark, folder).count()
    fewer = spark.read.parquet(f"{folder}/feed_files.parquet").limit(files - 1).toPandas()
    os.chmod(f"{folder}/feed_files.parquet", 0o644)
    fewer.to_parquet(f"{folder}/feed_files.parquet", coerce_timestamps="us")
    assert jobs.header_drift(spark, folder).count() == files - 1
    with pytest.raises(TypeError):
        jobs.pseudonymize_customers(spark, folder)
    with pytest.raises(ValueError):
        jobs.pseudonymize_customers(spark, folder, "")


def test_check_findings_are_appended(spark, data_dir, tmp_path):
    folder, root = f"{data_dir}/sf0.001", str(tmp_path / "warehouse")
    once = jobs.run_quality_checks(spark, folder, root)
    n = once.count()
    twice = jobs.run_quality_checks(spark, folder, root)
    assert twice.count() == 2 * n and twice.where("batch_id IS NULL OR checked_at IS NULL OR severity IS NULL").isEmpty()
    assert "dq_result" in str(jobs.layer_inventory(spark, folder).collect())
