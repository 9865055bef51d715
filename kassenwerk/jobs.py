"""Named jobs over a folder of warehouse input tables.

Each function takes a Spark session and the folder holding the input tables
(``sales_feed``, ``feed_files``, ``sales_landed``, ``load_batches``,
``fact_keys`` and the four prior dimensions, one Parquet file each) and
returns a DataFrame. Jobs of one session and folder share one ``Warehouse``,
so the raw history, staging and mart are derived once and reused.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassenwerk.operators import (
    assumptions,
    checks,
    cleansing,
    dimensional,
    drift,
    history,
    landing,
    profile_report,
    profiling,
    serving,
)
from kassenwerk.operators import staging as staging_ops
from kassenwerk.plans import catalog, pipeline
from kassenwerk.plans.warehouse import Warehouse
from kassenwerk.session import shared_dir
from kassenwerk.sources.tables import WarehouseInputs, input_version

_WAREHOUSES: dict[tuple[str, str], tuple[tuple, Warehouse]] = {}


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The shared warehouse plan of ``folder`` in this session, made anew when its input files change."""
    key, version = (spark.sparkContext.applicationId, folder), input_version(spark, folder)
    if key not in _WAREHOUSES or _WAREHOUSES[key][0] != version:
        _WAREHOUSES[key] = version, Warehouse.from_folder(spark, folder)
    return _WAREHOUSES[key][1]


def _feed(spark, folder) -> DataFrame:
    return warehouse(spark, folder).inputs.sales_feed


# ----------------------------------------------------------------- landing


def header_drift(spark, folder):
    return landing.header_drift(warehouse(spark, folder).inputs.feed_files)


def row_fingerprint(spark, folder):
    return landing.row_fingerprint(_feed(spark, folder))


def dedup_first_seen(spark, folder):
    w = warehouse(spark, folder)
    return landing.dedup_first_seen(w.inputs.sales_feed, w.inputs.feed_files)


def land_sales_files(spark, folder):
    w = warehouse(spark, folder)
    return w.new_raw_rows.select(*landing.RAW_COLUMNS)


def landing_counts(spark, folder):
    w = warehouse(spark, folder)
    return landing.landing_counts(w.inputs.sales_feed, w.inputs.feed_files, w.inputs.sales_landed).drop("file_seq")


def load_ledger(spark, folder):
    w = warehouse(spark, folder)
    ledger = landing.load_ledger(w.inputs.sales_feed, w.inputs.feed_files, w.inputs.sales_landed, w.inputs.load_batches)
    return ledger.select("batch_id", "source_file", "succeeded", "status", "rows_extracted", "rows_landed")


def restart_interrupted_loads(spark, folder):
    return landing.restart_interrupted_loads(warehouse(spark, folder).inputs.load_batches)


def recent_batches(spark, folder):
    return landing.recent_batches(warehouse(spark, folder).inputs.load_batches)


# --------------------------------------------------------------- cleansing


def normalize_text(spark, folder):
    return cleansing.normalize_text(_feed(spark, folder))


def type_dates(spark, folder):
    return cleansing.type_dates(_feed(spark, folder))


def type_times(spark, folder):
    return cleansing.type_times(_feed(spark, folder))


def type_decimals(spark, folder):
    return cleansing.type_decimals(_feed(spark, folder))


def type_integers(spark, folder):
    return cleansing.type_integers(_feed(spark, folder))


def type_booleans(spark, folder):
    return cleansing.type_booleans(_feed(spark, folder))


def standardize_categories(spark, folder):
    return cleansing.standardize_categories(_feed(spark, folder))


def strip_copy_prefix(spark, folder):
    return cleansing.strip_copy_prefixes(_feed(spark, folder))


def pad_and_default(spark, folder):
    return cleansing.pad_and_default(_feed(spark, folder))


def email_domains(spark, folder):
    return cleansing.email_domains(_feed(spark, folder))


def pseudonymize_customers(spark, folder, salt: str):
    return cleansing.pseudonymize_customers(_feed(spark, folder), salt)


def conform_sales(spark, folder):
    return cleansing.conform_sales(_feed(spark, folder))


# ----------------------------------------------------------------- staging


def upsert_staging(spark, folder):
    return staging_ops.upsert_staging(warehouse(spark, folder).winners)


def resolve_aliases(spark, folder):
    return warehouse(spark, folder).aliases.select("attribute", "id", "canonical", "variants", "votes")


def quarantine_rejects(spark, folder):
    return warehouse(spark, folder).rejects


def repair_amounts(spark, folder):
    return staging_ops.repair_amounts(warehouse(spark, folder).priced)


def correct_discount(spark, folder):
    return staging_ops.correct_discount(warehouse(spark, folder).priced)


def recompute_money(spark, folder):
    return staging_ops.recompute_money(warehouse(spark, folder).priced)


def compute_dq_flags(spark, folder):
    return staging_ops.compute_dq_flags(warehouse(spark, folder).priced)


def stage_sales(spark, folder):
    return warehouse(spark, folder).staging


def staging_flag_summary(spark, folder):
    return staging_ops.staging_flag_summary(warehouse(spark, folder).staging)


# -------------------------------------------------------------- dimensions


def holiday_calendar(spark, folder):
    return dimensional.holiday_calendar(spark)


def dim_date(spark, folder):
    return warehouse(spark, folder).dim_date


def unknown_members(spark, folder):
    i = warehouse(spark, folder).inputs
    return dimensional.unknown_members(spark, i.supplier_dim, i.product_dim, i.store_dim, i.customer_dim)


def dim_supplier(spark, folder):
    return warehouse(spark, folder).dim_supplier


def dim_product(spark, folder):
    return warehouse(spark, folder).dim_product


def dim_store(spark, folder):
    return warehouse(spark, folder).dim_store


def dim_customer(spark, folder):
    return warehouse(spark, folder).dim_customer


def load_dimensions(spark, folder):
    """Inserted, updated and total rows per upserted dimension."""
    w = warehouse(spark, folder)
    return dimensional.dimension_changes(
        {
            "dim_supplier": w.supplier_changes,
            "dim_product": w.product_changes,
            "dim_store": w.store_changes,
            "dim_customer": w.customer_changes,
        }
    )


def assign_sale_keys(spark, folder):
    return warehouse(spark, folder).sale_keys


def resolve_fact_keys(spark, folder):
    return warehouse(spark, folder).fact_keys_resolved


def load_fact_sales(spark, folder):
    return warehouse(spark, folder).fact


# ----------------------------------------------------------------- serving


def sales_enriched(spark, folder):
    return warehouse(spark, folder).enriched


def net_revenue(spark, folder):
    return warehouse(spark, folder).net


def returns_and_cancellations(spark, folder):
    return warehouse(spark, folder).returns


def dq_summary(spark, folder):
    return serving.dq_summary(warehouse(spark, folder).fact)


def revenue_by_store(spark, folder):
    return serving.revenue_by_store(warehouse(spark, folder).net)


def revenue_by_segment(spark, folder):
    return serving.revenue_by_segment(warehouse(spark, folder).net)


def return_rate_by_category(spark, folder):
    return serving.return_rate_by_category(warehouse(spark, folder).enriched)


def mart_row_counts(spark, folder):
    return serving.mart_row_counts(spark, warehouse(spark, folder).mart_tables())


def unknown_member_usage(spark, folder):
    return serving.unknown_member_usage(warehouse(spark, folder).fact)


def exclusion_cost(spark, folder):
    return serving.exclusion_cost(warehouse(spark, folder).enriched)


def customer_tier_history(spark, folder):
    return history.customer_tier_history(warehouse(spark, folder).staging)


def monthly_revenue(spark, folder):
    return history.monthly_revenue(warehouse(spark, folder).net)


def revenue_restatement(spark, folder):
    w = warehouse(spark, folder)
    return history.revenue_restatement(w.without_new_files().net, w.net)


def trace_deliveries(spark, folder):
    w = warehouse(spark, folder)
    return history.trace_deliveries(w.file_status, w.conformed_history, w.candidates, w.net)


def delivery_drift(spark, folder):
    w = warehouse(spark, folder)
    return drift.delivery_drift(w.inputs.sales_feed, w.inputs.sales_landed)


def revenue_sensitivity(spark, folder):
    w = warehouse(spark, folder)
    return assumptions.revenue_sensitivity(w.staging, assumptions.other_dates(w.winners, w.raw_history), w.mask)


def layer_inventory(spark, folder):
    w = warehouse(spark, folder)
    layers = {
        "raw": {"sales_raw": w.raw_history, "rejects": w.rejects},
        "staging": {"sales_clean": w.staging},
        "mart": {**w.mart_tables(), "vw_sales_enriched": None, "vw_net_revenue": None,
                 "vw_returns_and_cancellations": None, "vw_dq_summary": None},
        "meta": {"load_batch": w.inputs.load_batches, "dq_result": reduce(DataFrame.unionByName, _findings(w))},
    }
    return serving.layer_inventory(spark, layers)


# ------------------------------------------------------------------ checks


def check_constraints(spark, folder):
    w = warehouse(spark, folder)
    return checks.check_constraints(spark, w.staging, w.mart_tables())


def check_orphans(spark, folder):
    return checks.check_orphans(spark, warehouse(spark, folder).mart_tables())


def check_revenue_identity(spark, folder):
    return checks.check_revenue_identity(warehouse(spark, folder).fact)


def check_reconciliation(spark, folder):
    w = warehouse(spark, folder)
    return checks.check_reconciliation(spark, w.staging, w.mart_tables(), w.net)


def _findings(w: Warehouse) -> list[DataFrame]:
    """Groups of findings on the warehouse, under the last batch that this run's files get."""
    i = w.inputs
    batch_id = landing.load_ledger(i.sales_feed, i.feed_files, i.sales_landed, i.load_batches).agg(F.max("batch_id"))
    now = F.lit(dt.datetime.now(dt.timezone.utc))
    return checks.quality_findings(w.spark, w.staging, w.mart_tables(), w.net, batch_id.first()[0], now)


def run_quality_checks(spark, folder, root=None):
    """Run all checks, append their findings to the history of the warehouse at ``root``, and return the history.

    Without ``root`` a history of this call's own is begun in the shared folder.
    """
    root = root or _new_root(spark)
    pipeline.append_findings(_findings(warehouse(spark, folder)), root)
    return pipeline.read_stored(spark, root, pipeline.DQ)


# --------------------------------------------------------------- profiling


def _profile(job):
    def run(spark, folder):
        return job(_feed(spark, folder))

    run.__name__ = job.__name__
    run.__doc__ = job.__doc__
    return run


profile_completeness = _profile(profiling.profile_completeness)
profile_cardinality = _profile(profiling.profile_cardinality)
profile_candidate_keys = _profile(profiling.profile_candidate_keys)
profile_header_conflicts = _profile(profiling.profile_header_conflicts)
profile_key_formats = _profile(profiling.profile_key_formats)
profile_dependencies = _profile(profiling.profile_dependencies)
profile_alias_variants = _profile(profiling.profile_alias_variants)
profile_date_patterns = _profile(profiling.profile_date_patterns)
profile_date_order = _profile(profiling.profile_date_order)
profile_timespan = _profile(profiling.profile_timespan)
profile_casing_drift = _profile(profiling.profile_casing_drift)
profile_value_counts = _profile(profiling.profile_value_counts)
profile_numeric_text = _profile(profiling.profile_numeric_text)
profile_gap_overlap = _profile(profiling.profile_gap_overlap)
profile_ranges = _profile(profiling.profile_ranges)
profile_outliers = _profile(profiling.profile_outliers)
profile_identities = _profile(profiling.profile_identities)
profile_mismatch_by_status = _profile(profiling.profile_mismatch_by_status)
profile_customers = _profile(profiling.profile_customers)
profile_email_domains = _profile(profiling.profile_email_domains)
profile_source = _profile(profiling.profile_source)
approx_profile_cardinality = _profile(profiling.approx_profile_cardinality)
approx_profile_quantiles = _profile(profiling.approx_profile_quantiles)


def profile_report_markdown(spark, folder, out=None):
    """The profile in Markdown, written as one file below ``out`` or, without it, a new shared folder."""
    report = profile_report.profile_report_markdown(_feed(spark, folder)).checkpoint(eager=True)
    profile_report.write_report(report, out or os.path.join(shared_dir(spark), f"profile-{uuid.uuid4().hex}"))
    return report


def sample_rows(df: DataFrame, n: int = 5) -> DataFrame:
    return df.limit(n).select(F.to_json(F.struct("*")).alias("row"))


def _new_root(spark) -> str:
    return os.path.join(shared_dir(spark), f"warehouse-{uuid.uuid4().hex}")


def run_full_load(spark, folder, root=None):
    """One load run of the folder's export files into the warehouse at ``root``.

    Calling it again is a re-run: nothing lands twice and keys stay as they are. By
    default the warehouse lies in the cluster's shared folder under a name derived
    from ``folder``, so that a new session goes on where a stopped one ended.
    """
    if root is None:
        root = os.path.join(shared_dir(spark), "warehouse-" + hashlib.sha1(folder.encode()).hexdigest()[:12])
    return pipeline.run_full_load(spark, WarehouseInputs.from_folder(spark, folder), root)


def run_load_steps(spark, folder, root=None):
    """Landing, staging and mart load one after the other, by default into a new warehouse."""
    return pipeline.run_load_steps(spark, WarehouseInputs.from_folder(spark, folder), root or _new_root(spark))


def update_name_votes(spark, folder, root=None):
    """Votes for canonical names before and after the folder's files, by default in a new warehouse."""
    return pipeline.update_name_votes(spark, WarehouseInputs.from_folder(spark, folder), root or _new_root(spark))


def publish_sql_views(spark, folder, root=None):
    """Register the mart of the warehouse at ``root`` for SQL, loading it first where nothing is loaded yet."""
    root = root or _new_root(spark)
    if pipeline.current_snapshot(spark, root) is None:
        pipeline.run_load_steps(spark, WarehouseInputs.from_folder(spark, folder), root)
    return catalog.publish(spark, root, pipeline.current_snapshot(spark, root))
