"""The mart in SQL: tables and views under fixed names that always show the last completed load.

The names of tables stand for the files of a warehouse's newest snapshot, and the views
are plain SQL over them. Every load moves the tables on once its snapshot is complete,
so analysts never publish anything again. Names live in the catalogue that sessions
share. The tables are kept there as views of files, too, because sessions remember
where the files of a real table lie and would go on reading old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassenwerk.operators.serving import ENRICHED_COLUMNS
from kassenwerk.rules import MART_FLAG_NAMES, NET_REVENUE_MASK, UNKNOWN_KEY

TABLES = ("fact_sales", "dim_date", "dim_store", "dim_product", "dim_supplier", "dim_customer")

# The warehouse whose snapshots a published table follows.
ROOT_PROPERTY = "kassenwerk.root"

# Columns of the enriched view that are not found under their own name in one of the joined tables.
_DERIVED = {
    "hour_of_day": "TRY_CAST(SUBSTRING(f.transaction_time, 1, 2) AS SMALLINT)",
    "is_revenue_recognized": "f.transaction_status = 'Completed'",
    "store_is_placeholder": "s.is_placeholder",
    "product_base_price": "p.base_price",
    "is_walk_in": f"f.customer_key = {UNKNOWN_KEY}",
    "is_clean": "f.dq_flags = 0",
}


def _view_texts() -> dict[str, str]:
    """SQL of every view, in the order in which they build on each other."""
    columns = ", ".join(f"{_DERIVED.get(c, c)} AS {c}" for c in ENRICHED_COLUMNS)
    counts = ", ".join(f"COUNT_IF((dq_flags & {bit}) <> 0) AS {name}" for name, bit in MART_FLAG_NAMES)
    flags = ", ".join(name for name, _ in MART_FLAG_NAMES)
    return {
        "vw_sales_enriched": f"""
            SELECT {columns}
            FROM fact_sales f
            JOIN dim_date d USING (date_key)
            JOIN dim_store s USING (store_key)
            JOIN dim_product p USING (product_key)
            JOIN dim_supplier l USING (supplier_key)
            JOIN dim_customer c USING (customer_key)""",
        "vw_net_revenue": f"""
            SELECT * FROM vw_sales_enriched
            WHERE is_revenue_recognized AND (dq_flags & {NET_REVENUE_MASK}) = 0""",
        "vw_returns_and_cancellations": "SELECT * FROM vw_sales_enriched WHERE NOT is_revenue_recognized",
        "vw_dq_summary": f"""
            SELECT flag_name, rows_flagged,
                CAST(IF(lines > 0, ROUND(CAST(rows_flagged AS DECIMAL(20,0)) * 100 / CAST(lines AS DECIMAL(20,0)), 2), NULL)
                    AS DECIMAL(10,2)) AS pct_of_fact
            FROM (SELECT COUNT(*) AS lines, {counts} FROM fact_sales)
            UNPIVOT (rows_flagged FOR flag_name IN ({flags}))""",
    }


def _root_of(spark: SparkSession, table: str) -> str | None:
    if not spark.catalog.tableExists(table):
        return None
    properties = {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return properties.get(ROOT_PROPERTY)


def _point(spark: SparkSession, table: str, root: str, snapshot: str) -> None:
    spark.sql(
        f"CREATE OR REPLACE VIEW {table} TBLPROPERTIES ('{ROOT_PROPERTY}' = '{root}') "
        f"AS SELECT * FROM parquet.`{snapshot}/{table}`"
    )


def follow(spark: SparkSession, root: str, snapshot: str) -> None:
    """Point the tables published for the warehouse at ``root`` to ``snapshot``."""
    for table in TABLES:
        if _root_of(spark, table) == root:
            _point(spark, table, root, snapshot)


def publish(spark: SparkSession, root: str, snapshot: str) -> DataFrame:
    """Register all tables and views for SQL, replacing earlier ones; lists them with columns and rows."""
    for table in TABLES:
        _point(spark, table, root, snapshot)
    views = _view_texts()
    for view, text in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {text}")
    listed = [
        f"SELECT '{name}' AS name, '{'view' if name in views else 'table'}' AS kind, "
        f"{len(spark.table(name).columns)} AS column_count, COUNT(*) AS row_count FROM {name}"
        for name in (*TABLES, *views)
    ]
    return spark.sql(" UNION ALL ".join(listed))
