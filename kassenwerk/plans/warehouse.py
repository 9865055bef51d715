"""The layered warehouse as one lazy plan: raw, staging, mart.

``Warehouse`` derives every layer from the input tables of a load run. Each
layer is built once per object and shared, and the two tables that many jobs
reread — the conformed raw history and the staging table — are persisted, so
the alias vote, version pick and quarantine read the conformed history from
memory instead of re-parsing raw text. Persisted blocks are recomputed from
lineage if an executor is lost.

Nothing here writes; ``plans.pipeline`` writes the layers as snapshots.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassenwerk.operators import dimensional as dims
from kassenwerk.operators import landing, serving, staging
from kassenwerk.operators.staging import StagingOptions
from kassenwerk.rules import NET_REVENUE_MASK
from kassenwerk.session import apply_runtime_config, stored
from kassenwerk.sources.tables import WarehouseInputs, landed_raw


class Warehouse:
    """All layers of one load run, derived lazily from its inputs."""

    def __init__(
        self,
        spark: SparkSession,
        inputs: WarehouseInputs,
        options: StagingOptions = StagingOptions(),
        run_timestamp: Column | None = None,
        mask: int = NET_REVENUE_MASK,
    ):
        apply_runtime_config(spark)
        self.spark = spark
        self.inputs = inputs
        self.options = options
        self.mask = mask
        self.run_timestamp = run_timestamp if run_timestamp is not None else F.current_timestamp()

    def shared(self, df: DataFrame, name: str) -> DataFrame:
        """Materialise a layer many jobs reread and cut its lineage.

        With a checkpoint folder configured (``spark.checkpoint.dir``, a shared
        folder on a cluster) the layer is computed once and stored there as
        Parquet. Plans of later jobs stay small, read only the columns they
        need and know the size of the layer, and lost executors lose nothing.
        Without a folder it is persisted instead.
        """
        if self.spark.sparkContext.getCheckpointDir():
            return stored(df, name)
        return df.persist(StorageLevel.MEMORY_AND_DISK)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> Warehouse:
        return cls(spark, WarehouseInputs.from_folder(spark, folder), **kwargs)

    def without_new_files(self) -> Warehouse:
        """The warehouse as it was before this run's files were delivered."""
        inputs = replace(self.inputs, sales_feed=None, feed_files=None)
        return Warehouse(self.spark, inputs, self.options, self.run_timestamp, self.mask)

    # ------------------------------------------------------------- raw layer

    @cached_property
    def file_status(self) -> DataFrame:
        return landing.file_status(self.inputs.feed_files, self.inputs.sales_feed)

    @cached_property
    def landed(self) -> DataFrame:
        return landed_raw(self.inputs.sales_landed)

    @cached_property
    def new_raw_rows(self) -> DataFrame:
        """Rows this run appends to the raw table."""
        i = self.inputs
        repeated = self.shared(
            landing.repeated_fingerprints(i.sales_feed, i.sales_landed), "repeated-fingerprints"
        )
        new = landing.land_sales_files(i.sales_feed, i.feed_files, i.sales_landed, self.run_timestamp, repeated)
        return self.shared(new, "new-raw-rows")

    @cached_property
    def raw_history(self) -> DataFrame:
        return landing.raw_history(self.landed, None if self.inputs.sales_feed is None else self.new_raw_rows)

    @cached_property
    def conformed_history(self) -> DataFrame:
        return self.shared(staging.conform_history(self.raw_history), "conformed-history")

    # --------------------------------------------------------- staging layer

    @cached_property
    def aliases(self) -> DataFrame:
        return self.shared(staging.resolve_aliases(self.conformed_history), "aliases")

    @cached_property
    def winners(self) -> DataFrame:
        repeated = self.shared(staging.repeated_transactions(self.conformed_history), "repeated-transactions")
        return staging.upsert_winners(self.conformed_history, repeated)

    @cached_property
    def candidates(self) -> DataFrame:
        return staging.quarantine_candidates(self.conformed_history, self.winners)

    @cached_property
    def rejects(self) -> DataFrame:
        rejected = self.shared(staging.rejected_rows(self.candidates), "rejected-rows")
        return staging.quarantine_rejects(rejected, self.raw_history, self.options.batch_id, self.run_timestamp)

    @cached_property
    def current(self) -> DataFrame:
        return staging.current_rows(self.candidates, self.aliases)

    @cached_property
    def priced(self) -> DataFrame:
        return staging.price_lines(self.current, self.options)

    @cached_property
    def staging(self) -> DataFrame:
        return self.shared(staging.stage_sales(self.priced, self.options), "staging")

    # ------------------------------------------------------------ mart layer

    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.spark)

    @cached_property
    def supplier_changes(self) -> DataFrame:
        return dims.dim_supplier(self.spark, self.staging, self.inputs.supplier_dim)

    @cached_property
    def product_changes(self) -> DataFrame:
        return dims.dim_product(self.spark, self.staging, self.inputs.product_dim, self.dim_supplier)

    @cached_property
    def store_changes(self) -> DataFrame:
        return dims.dim_store(self.spark, self.staging, self.inputs.store_dim)

    @cached_property
    def customer_changes(self) -> DataFrame:
        return dims.dim_customer(self.spark, self.staging, self.inputs.customer_dim)

    @cached_property
    def dim_supplier(self) -> DataFrame:
        return self.shared(dims.without_change(self.supplier_changes), "dim-supplier")

    @cached_property
    def dim_product(self) -> DataFrame:
        return self.shared(dims.without_change(self.product_changes), "dim-product")

    @cached_property
    def dim_store(self) -> DataFrame:
        return self.shared(dims.without_change(self.store_changes), "dim-store")

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self.shared(dims.without_change(self.customer_changes), "dim-customer")

    @cached_property
    def sale_keys(self) -> DataFrame:
        return dims.assign_sale_keys(self.staging, self.inputs.fact_keys)

    @cached_property
    def fact_keys_resolved(self) -> DataFrame:
        return dims.resolve_fact_keys(self.staging, self.dim_store, self.dim_product, self.dim_customer)

    @cached_property
    def fact(self) -> DataFrame:
        return self.shared(
            dims.load_fact_sales(
                self.staging,
                self.sale_keys,
                self.fact_keys_resolved,
                self.options.batch_id,
                self.run_timestamp,
            ),
            "fact",
        )

    def mart_tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_store": self.dim_store,
            "dim_product": self.dim_product,
            "dim_supplier": self.dim_supplier,
            "dim_customer": self.dim_customer,
            "fact_sales": self.fact,
        }

    # --------------------------------------------------------------- serving

    @cached_property
    def enriched(self) -> DataFrame:
        return serving.sales_enriched(
            self.fact, self.dim_date, self.dim_store, self.dim_product, self.dim_supplier, self.dim_customer
        )

    @cached_property
    def net(self) -> DataFrame:
        return serving.net_revenue(self.enriched, self.mask)

    @cached_property
    def returns(self) -> DataFrame:
        return serving.returns_and_cancellations(self.enriched)
