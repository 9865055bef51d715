"""Staging: one typed, repaired and flagged row per transaction.

Order matters and is kept: conform every raw row, vote aliases over all
history, pick the current version of each transaction, quarantine unusable
rows, repair missing amounts, void impossible discounts, recompute money,
then pack the quality flags. Suspect rows are flagged, never deleted.

Money uses exact decimals throughout: working values are ``decimal(18,6)``,
cents are rounded half to even as the repair rules demand, and only the final
storage casts round half away from zero.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassenwerk.functions.keys import issue_keys, left_lookup
from kassenwerk.functions.parsing import is_uuid
from kassenwerk.functions.text import clean_text
from kassenwerk.operators.cleansing import (
    CONFORMED_COLUMNS,
    conform_sales,
    customer_reference,
    email_domain_columns,
)
from kassenwerk.rules import (
    FLAG_BITS,
    MISSING_MANDATORY_KEY,
    PLACEHOLDER_DISTRICT_IDS,
    PLACEHOLDER_STORE_IDS,
    QUANTITY_OUTLIER_THRESHOLD,
    TAX_RATE,
    TOTAL_TOLERANCE,
    UNPARSEABLE_DATE,
)
from kassenwerk.schemas import FEED_COLUMNS, STAGING_COLUMNS

WORKING = "decimal(18,6)"

# Attributes chosen by majority vote per id: (attribute, id column).
ALIAS_PAIRS = (
    ("store_name", "store_id"),
    ("store_type", "store_id"),
    ("supplier_name", "supplier_id"),
    ("product_name", "product_id"),
)


@dataclass(frozen=True)
class StagingOptions:
    """Parameters of the staging rules."""

    outlier_threshold: int = QUANTITY_OUTLIER_THRESHOLD
    placeholder_stores: tuple[int, ...] = PLACEHOLDER_STORE_IDS
    placeholder_districts: tuple[int, ...] = PLACEHOLDER_DISTRICT_IDS
    pseudonymize: bool = False
    salt: str | None = None
    batch_id: int | None = None

    def __post_init__(self):
        if self.pseudonymize and not self.salt:
            raise ValueError("pseudonymising customer names requires a non-empty salt")


def conform_history(history: DataFrame) -> DataFrame:
    """Every raw row conformed, with its fingerprint, lineage and arrival rank."""
    return conform_sales(history, keep=["_row_hash", "_source_file", "_source_line_no", "_history_rank"])


def count_name_votes(conformed: DataFrame) -> DataFrame:
    """How many rows carry each value of each (attribute, id), and where it was first seen.

    The counts combine map-side, so a store holding a third of all rows adds one row
    per distinct spelling.
    """
    votes = F.array(
        *[
            F.struct(F.lit(attribute).alias("attribute"), F.col(id_col).alias("id"), F.col(attribute).alias("value"))
            for attribute, id_col in ALIAS_PAIRS
        ]
    )
    return (
        conformed.select("_history_rank", F.inline(votes))
        .filter(F.col("id").isNotNull() & F.col("value").isNotNull())
        .groupBy("attribute", "id", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.min("_history_rank").alias("first_seen"))
    )


def merge_name_votes(votes: DataFrame) -> DataFrame:
    """Votes counted over separate parts of the history as one count over all of it."""
    return votes.groupBy("attribute", "id", "value").agg(
        F.sum("n").alias("n"), F.min("first_seen").alias("first_seen")
    )


def elect_names(votes: DataFrame) -> DataFrame:
    """Canonical value per (attribute, id): most rows win, then the longer value, then the one seen first."""
    preference = F.struct(-F.col("n"), -F.length("value"), F.col("first_seen"))
    return votes.groupBy("attribute", "id").agg(
        F.min_by("value", preference).alias("canonical"),
        F.count(F.lit(1)).alias("variants"),
        F.sum("n").alias("votes"),
    )


def resolve_aliases(conformed: DataFrame) -> DataFrame:
    """Canonical value per (attribute, id) by majority vote over all history."""
    return elect_names(count_name_votes(conformed))


def name_changes(before: DataFrame, added: DataFrame) -> DataFrame:
    """Votes per value before and from newly landed rows, and whether it won its id's vote then and wins it now."""
    after = merge_name_votes(before.unionByName(added))
    value, name = ["attribute", "id", "value"], ["attribute", "id"]
    was, now = (
        elect_names(votes).select(*name, F.col("canonical").alias(column))
        for votes, column in ((before, "was"), (after, "now"))
    )
    old = F.coalesce("votes_before", F.lit(0))
    return (
        after.join(before.select(*value, F.col("n").alias("votes_before")), value, "left")
        .join(was, name, "left")
        .join(now, name)
        .select(
            *value,
            old.alias("votes_before"),
            (F.col("n") - old).alias("votes_added"),
            F.col("value").eqNullSafe(F.col("was")).alias("was_canonical"),
            (F.col("value") == F.col("now")).alias("is_canonical"),
        )
    )


def apply_aliases(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace store name and type, supplier name and product name by the canonical value.

    Rows with a NULL id keep their own value.
    """
    def table(id_col: str, *attributes: str) -> DataFrame:
        picked = aliases.filter(F.col("attribute").isin(*attributes))
        return picked.groupBy(F.col("id").alias(id_col)).agg(
            *[F.max(F.when(F.col("attribute") == a, F.col("canonical"))).alias(f"_canon_{a}") for a in attributes]
        )

    out = rows
    for id_col, attributes in (
        ("store_id", ("store_name", "store_type")),
        ("supplier_id", ("supplier_name",)),
        ("product_id", ("product_name",)),
    ):
        out = left_lookup(out, id_col, table(id_col, *attributes), id_col, ["_row_hash"])
        for a in attributes:
            out = out.withColumn(a, F.coalesce(F.col(f"_canon_{a}"), F.col(a))).drop(f"_canon_{a}")
    return out


def repeated_transactions(conformed: DataFrame) -> DataFrame:
    """64-bit hashes of the transaction ids that more than one row carries.

    Counting needs a few bytes per row. Two ids may share a hash; both are listed then.
    """
    hashes = conformed.filter(F.col("transaction_id").isNotNull()).select(F.xxhash64("transaction_id").alias("_id_hash"))
    return hashes.groupBy("_id_hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("_id_hash")


def upsert_winners(conformed: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """The current version of each transaction: latest arrival wins.

    Keyed by the cleaned transaction id (case kept); keyless rows are left
    out. Only rows of the ``repeated`` transactions have to be brought together
    and compared. All others are the one version of theirs and stay where they are.
    """
    if repeated is None:
        repeated = repeated_transactions(conformed)
    keyed = conformed.filter(F.col("transaction_id").isNotNull())
    hashed = keyed.withColumn("_id_hash", F.xxhash64("transaction_id"))
    single = hashed.join(repeated, "_id_hash", "left_anti").select(*keyed.columns, F.lit(1).cast("bigint").alias("versions"))
    latest = (
        hashed.join(repeated, "_id_hash", "left_semi")
        .groupBy(F.col("transaction_id").alias("_key"))
        .agg(
            F.max_by(F.struct(*keyed.columns), F.col("_history_rank")).alias("w"),
            F.count(F.lit(1)).alias("versions"),
        )
    )
    return single.unionByName(latest.select("w.*", "versions"))


def upsert_staging(winners: DataFrame) -> DataFrame:
    return winners.select("transaction_id", "_row_hash", "_source_file", "_source_line_no", "versions")


def reject_reason() -> Column:
    return F.when(F.col("transaction_date").isNull(), F.lit(UNPARSEABLE_DATE)).when(
        F.col("transaction_id").isNull() | F.col("product_id").isNull(), F.lit(MISSING_MANDATORY_KEY)
    )


def quarantine_candidates(conformed: DataFrame, winners: DataFrame) -> DataFrame:
    """Keyless raw rows plus each transaction's current version, with a reject reason."""
    cols = [c for c in CONFORMED_COLUMNS] + ["_row_hash", "_source_file", "_source_line_no", "_history_rank"]
    keyless = conformed.filter(F.col("transaction_id").isNull()).select(*cols)
    return keyless.unionByName(winners.select(*cols)).withColumn("reason_code", reject_reason())


def rejected_rows(candidates: DataFrame) -> DataFrame:
    """Fingerprint, transaction, reason and its detail of every rejected row."""
    return candidates.filter(F.col("reason_code").isNotNull()).select(
        "_row_hash",
        "transaction_id",
        "reason_code",
        F.when(F.col("reason_code") == UNPARSEABLE_DATE, F.lit("transaction_date missing or unreadable"))
        .when(F.col("transaction_id").isNull(), F.lit("transaction_id missing"))
        .otherwise(F.lit("product_id missing or unreadable"))
        .alias("reason_detail"),
    )


def quarantine_rejects(
    rejected: DataFrame,
    history: DataFrame,
    batch_id: int | None = None,
    rejected_at: Column | None = None,
) -> DataFrame:
    """Rejected rows with reason, detail and the raw values as a JSON payload.

    Raw rows are first looked up by a short hash of their fingerprint, so that only
    those of rejected rows travel to the exact join.
    """
    short = F.xxhash64("_row_hash").alias("_short_hash")
    found = history.select("*", short).join(rejected.select(short), "_short_hash", "left_semi")
    payload = F.to_json(F.struct(*FEED_COLUMNS), {"ignoreNullFields": "false"})
    with_payload = rejected.join(found.select("_row_hash", payload.alias("payload")), "_row_hash")
    keyed = issue_keys(with_payload, "_row_hash", F.lit(0), "reject_id")
    return keyed.select(
        "_row_hash",
        "transaction_id",
        "reason_code",
        "reason_detail",
        "payload",
        "reject_id",
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        (rejected_at if rejected_at is not None else F.current_timestamp()).alias("rejected_at"),
    )


def current_rows(candidates: DataFrame, aliases: DataFrame) -> DataFrame:
    """Transactions that pass quarantine, with canonical alias values."""
    passed = candidates.filter(
        F.col("reason_code").isNull() & F.col("transaction_id").isNotNull()
    ).drop("reason_code")
    return apply_aliases(passed, aliases)


def _cents(x: Column) -> Column:
    return F.bround(x, 2)


def price_lines(current: DataFrame, options: StagingOptions = StagingOptions()) -> DataFrame:
    """Repair, discount correction, recomputation and flag conditions, step by step.

    Each ``select`` sees the previous step's result, as the rules require.
    """
    c = F.col
    repaired_unit = F.coalesce(
        c("unit_price"),
        F.when(
            c("base_price").isNotNull() & c("discount_rate").isNotNull(),
            _cents(c("base_price") * (F.lit(1) - c("discount_rate"))),
        ).try_cast(WORKING),
    )
    step1 = current.withColumn("_unit_in", c("unit_price")).withColumn("unit_price", repaired_unit)
    repaired_qty = F.coalesce(
        c("quantity"),
        F.when(
            c("total_amount_raw").isNotNull() & c("unit_price").isNotNull() & (c("unit_price") != 0),
            F.bround(F.try_divide(c("total_amount_raw"), c("unit_price")), 0),
        ).try_cast(WORKING),
    )
    step2 = step1.withColumn("_qty_in", c("quantity")).withColumn("quantity", repaired_qty)
    repaired_total = F.coalesce(
        c("total_amount_raw"),
        F.when(
            c("quantity").isNotNull() & c("unit_price").isNotNull(),
            _cents(c("quantity") * c("unit_price")),
        ).try_cast(WORKING),
    )
    step3 = (
        step2.withColumn("_total_in", c("total_amount_raw"))
        .withColumn("total_amount_raw", repaired_total)
        .withColumn(
            "repaired",
            (c("_unit_in").isNull() & c("unit_price").isNotNull())
            | (c("_qty_in").isNull() & c("quantity").isNotNull())
            | (c("_total_in").isNull() & c("total_amount_raw").isNotNull()),
        )
        .withColumn("unit_price_repaired", c("unit_price"))
        .drop("_unit_in", "_qty_in", "_total_in")
    )
    out_of_range = c("discount_rate").isNotNull() & ~c("discount_rate").between(0, 1)
    step4 = (
        step3.withColumn("discount_out_of_range", out_of_range)
        .withColumn("unit_price", F.when(c("discount_out_of_range"), c("base_price")).otherwise(c("unit_price")))
        .withColumn(
            "discount_rate",
            F.when(c("discount_out_of_range"), F.lit(None).cast(WORKING)).otherwise(c("discount_rate")),
        )
    )
    total = _cents(c("quantity") * c("unit_price"))
    step5 = step4.withColumn("total_amount", total.try_cast("decimal(14,2)")).withColumn(
        "tax_amount", _cents(c("total_amount") * F.lit(TAX_RATE)).try_cast("decimal(14,2)")
    )
    domain, parseable = email_domain_columns(c("customer_email"))
    step6 = step5.withColumn("email_domain", domain).withColumn("email_parseable", parseable)
    conditions = {
        1: c("total_amount").isNotNull()
        & c("total_amount_raw").isNotNull()
        & (F.abs(c("total_amount") - c("total_amount_raw")) > F.lit(TOTAL_TOLERANCE)),
        2: c("quantity") > F.lit(options.outlier_threshold),
        4: c("discount_out_of_range"),
        8: (c("quantity") < 0) & (c("transaction_status") == "Completed"),
        16: c("store_id").isin(*options.placeholder_stores) | c("district_id").isin(*options.placeholder_districts),
        32: c("repaired"),
        64: c("customer_id").isNull(),
        128: c("discount_applied").isNotNull()
        & (c("discount_applied") != F.coalesce(c("discount_rate") > 0, F.lit(False))),
        512: ~is_uuid(c("transaction_id")),
        1024: ~c("email_parseable"),
    }
    flags = sum((F.when(cond, F.lit(bit)).otherwise(F.lit(0)) for bit, cond in conditions.items()), F.lit(0))
    return step6.withColumn("dq_flags", flags.cast("int"))


def stage_sales(priced: DataFrame, options: StagingOptions = StagingOptions()) -> DataFrame:
    """The staging table: storage types, whole quantities, no e-mail addresses."""
    c = F.col
    name = (
        customer_reference(c("customer_name"), options.salt) if options.pseudonymize else c("customer_name")
    )
    values = {
        "batch_id": F.lit(options.batch_id),
        "customer_name": name,
        "quantity": c("quantity"),
        "tax_rate": F.lit(TAX_RATE),
    }
    return priced.select(
        *[
            (values[n] if n in values else c(n)).try_cast(kind).alias(n)
            for n, kind in STAGING_COLUMNS
        ]
    )


def repair_amounts(priced: DataFrame) -> DataFrame:
    """Amounts after the repair steps, before the discount correction."""
    return priced.select(
        "transaction_id",
        F.col("unit_price_repaired").alias("unit_price"),
        "quantity",
        "total_amount_raw",
        "repaired",
    )


def correct_discount(priced: DataFrame) -> DataFrame:
    return priced.select("transaction_id", "discount_rate", "unit_price", "discount_out_of_range")


def recompute_money(priced: DataFrame) -> DataFrame:
    return priced.select(
        "transaction_id",
        F.col("quantity").try_cast("int").alias("quantity"),
        "total_amount",
        F.lit(TAX_RATE).try_cast("decimal(5,4)").alias("tax_rate"),
        "tax_amount",
    )


def compute_dq_flags(priced: DataFrame) -> DataFrame:
    return priced.select("transaction_id", "dq_flags")


def staging_flag_summary(staging: DataFrame) -> DataFrame:
    """Per quality flag that occurs: staged rows with the bit and their share."""
    counts = staging.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if((F.col("dq_flags").bitwiseAND(bit)) != 0).alias(name) for name, bit in FLAG_BITS],
    )
    bits = F.create_map(*[x for name, bit in FLAG_BITS for x in (F.lit(name), F.lit(bit))])
    return (
        counts.unpivot("_all", [name for name, _ in FLAG_BITS], "flag", "rows")
        .filter(F.col("rows") > 0)
        .select(
            "flag",
            bits[F.col("flag")].cast("int").alias("bit"),
            F.col("rows").cast("bigint").alias("rows"),
            (F.col("rows") * 100.0 / F.col("_all")).alias("pct"),
        )
        .orderBy(F.col("rows").desc(), F.col("bit"))
    )


__all__ = [
    "ALIAS_PAIRS",
    "StagingOptions",
    "apply_aliases",
    "conform_history",
    "count_name_votes",
    "current_rows",
    "elect_names",
    "merge_name_votes",
    "name_changes",
    "price_lines",
    "quarantine_candidates",
    "quarantine_rejects",
    "rejected_rows",
    "repeated_transactions",
    "resolve_aliases",
    "stage_sales",
    "staging_flag_summary",
    "upsert_staging",
    "upsert_winners",
]
