"""Distributed profiling of delivered sales records.

Every profile reads records as delivered (only an empty field is NULL, text
is not trimmed) and returns a small DataFrame. Wide checks aggregate once and
reshape with ``unpivot``; "a few smallest examples" use a row-number limit,
which Spark applies per partition before the shuffle. Values of personal
columns never appear in any output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassenwerk.functions.keys import one_row
from kassenwerk.functions.parsing import INVOICE_SHAPE, UUID_SHAPE, loose_number
from kassenwerk.functions.text import fold, title_case
from kassenwerk.schemas import FEED_COLUMNS, PERSONAL_COLUMNS

DEPENDENCY_PAIRS = (
    ("store_id", "store_name"),
    ("store_id", "store_location"),
    ("store_id", "store_type"),
    ("store_id", "store_size_sqm"),
    ("store_id", "district_id"),
    ("district_id", "district_name"),
    ("district_id", "postal_code"),
    ("product_id", "product_name"),
    ("product_id", "product_category"),
    ("product_id", "product_subcategory"),
    ("product_id", "product_brand"),
    ("product_id", "product_department"),
    ("product_id", "supplier_id"),
    ("product_id", "base_price"),
    ("supplier_id", "supplier_name"),
    ("sales_staff_id", "sales_staff_name"),
    ("promotion_id", "promotion_name"),
    ("customer_id", "customer_loyalty_status"),
)
CASING_COLUMNS = (
    "transaction_status",
    "store_type",
    "store_name",
    "district_name",
    "customer_loyalty_status",
    "product_category",
    "product_department",
    "payment_method",
    "discount_applied",
    "tax_rate",
)
VALUE_COUNT_COLUMNS = ("transaction_status", "store_type", "payment_method")
NUMERIC_TEXT_COLUMNS = ("quantity", "unit_price", "total_amount")
MEASURE_COLUMNS = ("quantity", "unit_price", "base_price", "discount_rate", "total_amount", "tax_amount")
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
DATE_SHAPES = (
    ("YYYY-MM-DD", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
    ("DD-MM-YYYY or MM-DD-YYYY", r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"),
    ("DD/MM/YYYY or MM/DD/YYYY", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"),
    ("DD.MM.YYYY", r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"),
)


def _long(records: DataFrame, columns) -> DataFrame:
    """(column_name, value) pairs for the given columns, NULL values kept."""
    return records.select(*columns).unpivot([], list(columns), "column_name", "value")


def _smallest(pairs: DataFrame, group: str, value: str, k: int, out: str) -> DataFrame:
    """The ``k`` smallest distinct values per group, as a sorted array."""
    rn = F.row_number().over(Window.partitionBy(group).orderBy(value))
    return (
        pairs.select(group, value)
        .distinct()
        .withColumn("_rn", rn)
        .filter(F.col("_rn") <= k)
        .groupBy(group)
        .agg(F.array_sort(F.collect_list(value)).alias(out))
    )


def profile_completeness(records: DataFrame) -> DataFrame:
    counts = records.agg(
        F.count(F.lit(1)).alias("_all"), *[F.count_if(F.col(c).isNull()).alias(c) for c in FEED_COLUMNS]
    )
    return (
        counts.unpivot("_all", list(FEED_COLUMNS), "column_name", "missing")
        .filter(F.col("missing") > 0)
        .select(
            "column_name",
            F.col("missing").cast("bigint"),
            (F.col("missing") / F.col("_all")).alias("share"),
            F.col("_all").cast("bigint").alias("total_rows"),
            F.lit(len(FEED_COLUMNS)).alias("total_columns"),
        )
    )


def profile_cardinality(records: DataFrame) -> DataFrame:
    """Exact distinct non-NULL values per column; personal values stay inside the job."""
    distinct = (
        _long(records, FEED_COLUMNS)
        .filter(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    names = records.sparkSession.createDataFrame([(c,) for c in FEED_COLUMNS], "column_name string")
    return names.join(distinct, "column_name", "left").select(
        "column_name",
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        F.col("column_name").isin(*PERSONAL_COLUMNS).alias("is_personal"),
    )


def approx_profile_cardinality(records: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct values per column, from one pass of mergeable theta sketches.

    A sketch holds up to ``2**lg_k`` hashes, so it counts smaller columns exactly and
    estimates larger ones within about 1%.
    """
    counted = records.agg(
        *[F.theta_sketch_estimate(F.theta_sketch_agg(c, lg_k)).cast("double").alias(c) for c in FEED_COLUMNS]
    )
    return counted.unpivot([], list(FEED_COLUMNS), "column_name", "estimated_distinct")


def profile_candidate_keys(records: DataFrame) -> DataFrame:
    tid = F.col("transaction_id")
    return records.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.struct(*FEED_COLUMNS)).alias("_distinct_rows"),
        F.countDistinct(tid).alias("transaction_id_distinct"),
        F.max(tid.isNull().cast("int")).alias("_tid_null"),
        F.countDistinct("invoice_number").alias("invoice_number_distinct"),
    ).select(
        F.col("rows").cast("bigint"),
        (F.col("rows") - F.col("_distinct_rows")).cast("bigint").alias("duplicate_rows"),
        (F.col("rows") - F.col("transaction_id_distinct") - F.coalesce("_tid_null", F.lit(0)))
        .cast("bigint")
        .alias("transaction_id_duplicates"),
        F.col("transaction_id_distinct").cast("bigint"),
        F.col("invoice_number_distinct").cast("bigint"),
    )


HEADER_ATTRIBUTES = ("transaction_date", "store_id", "customer_id", "payment_method", "sales_staff_id")


def profile_header_conflicts(records: DataFrame) -> DataFrame:
    per_invoice = (
        records.filter(F.col("invoice_number").isNotNull())
        .groupBy("invoice_number")
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[(F.min(a) != F.max(a)).alias(a) for a in HEADER_ATTRIBUTES],
        )
        .filter(F.col("n") > 1)
    )
    counts = per_invoice.agg(
        F.count(F.lit(1)).alias("repeated_invoices"),
        *[F.count_if(F.col(a)).alias(a) for a in HEADER_ATTRIBUTES],
    )
    return counts.unpivot("repeated_invoices", list(HEADER_ATTRIBUTES), "attribute", "conflicting").select(
        "attribute",
        F.col("repeated_invoices").cast("bigint"),
        F.col("conflicting").cast("bigint"),
        F.when(F.col("repeated_invoices") > 0, F.col("conflicting") / F.col("repeated_invoices")).alias("share"),
    )


def profile_key_formats(records: DataFrame) -> DataFrame:
    shapes = (("transaction_id", UUID_SHAPE), ("invoice_number", INVOICE_SHAPE))
    pairs = None
    for col, shape in shapes:
        part = records.select(
            F.lit(col).alias("column_name"),
            F.col(col).alias("value"),
            F.coalesce(F.col(col).rlike(shape), F.lit(False)).alias("ok"),
        )
        pairs = part if pairs is None else pairs.unionByName(part)
    counts = pairs.groupBy("column_name").agg(
        F.count_if("ok").alias("matching"), F.count_if(~F.col("ok")).alias("not_matching")
    )
    examples = _smallest(
        pairs.filter(~F.col("ok") & F.col("value").isNotNull()), "column_name", "value", 3, "examples"
    )
    return counts.join(examples, "column_name", "left").select(
        "column_name",
        "matching",
        "not_matching",
        F.coalesce("examples", F.array().cast("array<string>")).alias("examples"),
    )


def _dependency_pairs(records: DataFrame, pairs) -> DataFrame:
    out = None
    for key, attribute in pairs:
        part = records.select(
            F.lit(key).alias("key_column"),
            F.lit(attribute).alias("attribute"),
            F.col(key).alias("key_value"),
            F.col(attribute).alias("value"),
        )
        out = part if out is None else out.unionByName(part)
    return out.filter(F.col("key_value").isNotNull() & F.col("value").isNotNull())


def profile_dependencies(records: DataFrame) -> DataFrame:
    per_key = (
        _dependency_pairs(records, DEPENDENCY_PAIRS)
        .groupBy("key_column", "attribute", "key_value")
        .agg(F.countDistinct("value").alias("raw"), F.countDistinct(fold(F.col("value"))).alias("folded"))
    )
    summary = per_key.groupBy("key_column", "attribute").agg(
        F.max("raw").alias("max_variants"),
        F.count_if(F.col("raw") > 1).alias("keys_affected"),
        F.count_if(F.col("folded") > 1).alias("_aliased"),
    )
    names = records.sparkSession.createDataFrame(list(DEPENDENCY_PAIRS), "key_column string, attribute string")
    return names.join(summary, ["key_column", "attribute"], "left").select(
        "key_column",
        "attribute",
        F.coalesce("max_variants", F.lit(0)).cast("bigint").alias("max_variants"),
        F.coalesce("keys_affected", F.lit(0)).cast("bigint").alias("keys_affected"),
        F.when(F.coalesce("keys_affected", F.lit(0)) == 0, F.lit("clean"))
        .when(F.col("_aliased") == 0, F.lit("casing only"))
        .otherwise(F.lit("alias"))
        .alias("status"),
    )


def profile_alias_variants(records: DataFrame) -> DataFrame:
    pairs = [(k, a) for k, a in DEPENDENCY_PAIRS if a not in PERSONAL_COLUMNS]
    distinct = _dependency_pairs(records, pairs).distinct()
    return (
        distinct.groupBy("key_column", "attribute", "key_value")
        .agg(
            F.countDistinct(fold(F.col("value"))).alias("_folded"),
            F.array_sort(F.collect_list("value")).alias("variants"),
        )
        .filter(F.col("_folded") > 1)
        .drop("_folded")
    )


def profile_date_patterns(records: DataFrame) -> DataFrame:
    v = F.col("transaction_date")
    label = None
    for name, shape in DATE_SHAPES:
        label = (F.when if label is None else label.when)(v.rlike(shape), F.lit(name))
    labelled = records.select(
        F.coalesce(label, F.lit("none")).alias("pattern"), v.alias("value"), "source_file", "source_line"
    )
    counts = labelled.groupBy("pattern").agg(F.count(F.lit(1)).alias("rows"))
    rn = F.row_number().over(Window.partitionBy("pattern").orderBy("source_file", "source_line"))
    examples = (
        labelled.filter(F.col("pattern") != "none")
        .withColumn("_rn", rn)
        .filter(F.col("_rn") <= 3)
        .groupBy("pattern")
        .agg(F.sort_array(F.collect_list(F.struct("_rn", "value"))).alias("_ex"))
        .select("pattern", F.transform("_ex", lambda x: x["value"]).alias("examples"))
    )
    names = records.sparkSession.createDataFrame([(n,) for n, _ in DATE_SHAPES] + [("none",)], "pattern string")
    return (
        names.join(counts, "pattern", "left")
        .join(examples, "pattern", "left")
        .filter((F.col("pattern") == "none") | F.col("rows").isNotNull())
        .select(
            "pattern",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("examples", F.array().cast("array<string>")).alias("examples"),
        )
    )


def profile_date_order(records: DataFrame) -> DataFrame:
    v = F.col("transaction_date")
    blocks = (("dash", r"^([0-9]{2})-([0-9]{2})-([0-9]{4})\z"), ("slash", r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"))
    parts = None
    for name, shape in blocks:
        part = records.filter(v.rlike(shape)).select(
            F.lit(name).alias("block"),
            F.regexp_extract(v, shape, 1).cast("int").alias("a"),
            F.regexp_extract(v, shape, 2).cast("int").alias("b"),
        )
        parts = part if parts is None else parts.unionByName(part)
    return parts.groupBy("block").agg(F.max("a").alias("first_max"), F.max("b").alias("second_max")).select(
        "block",
        "first_max",
        "second_max",
        F.when(F.col("first_max") > 12, F.lit("day-first"))
        .when(F.col("second_max") > 12, F.lit("month-first"))
        .otherwise(F.lit("AMBIGUOUS"))
        .alias("verdict"),
    )


def _timespan_date(v: Column) -> Column:
    from kassenwerk.functions.parsing import parse_date

    return parse_date(v, dotted=False)


def profile_timespan(records: DataFrame) -> DataFrame:
    d = _timespan_date(F.col("transaction_date"))
    monthly = records.select(d.alias("d")).groupBy(F.date_format("d", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("d").alias("lo"), F.max("d").alias("hi")
    )
    everything = Window.partitionBy(F.lit(1))
    return (
        monthly.withColumn("earliest", F.min("lo").over(everything))
        .withColumn("latest", F.max("hi").over(everything))
        .withColumn("unparseable", F.sum(F.when(F.col("month").isNull(), F.col("rows")).otherwise(0)).over(everything))
        .filter(F.col("month").isNotNull())
        .select("month", F.col("rows").cast("bigint"), "earliest", "latest", F.col("unparseable").cast("bigint"))
    )


def profile_casing_drift(records: DataFrame) -> DataFrame:
    return (
        _long(records, CASING_COLUMNS)
        .groupBy("column_name")
        .agg(
            F.countDistinct("value").alias("raw_distinct"),
            F.countDistinct(fold(F.col("value"))).alias("folded_distinct"),
        )
        .select(
            "column_name",
            F.col("raw_distinct").cast("bigint"),
            F.col("folded_distinct").cast("bigint"),
            (F.col("raw_distinct") != F.col("folded_distinct")).alias("drift"),
        )
    )


def profile_value_counts(records: DataFrame) -> DataFrame:
    return _long(records, VALUE_COUNT_COLUMNS).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )


def profile_numeric_text(records: DataFrame) -> DataFrame:
    pairs = _long(records, NUMERIC_TEXT_COLUMNS).withColumn(
        "plain", F.coalesce(F.col("value").rlike(PLAIN_NUMBER), F.lit(False))
    )
    counts = pairs.groupBy("column_name").agg(
        F.count_if("plain").alias("plain"), F.count_if(~F.col("plain")).alias("other")
    )
    odd = _smallest(pairs.filter(~F.col("plain") & F.col("value").isNotNull()), "column_name", "value", 5, "odd_examples")
    return counts.join(odd, "column_name", "left").select(
        "column_name",
        "plain",
        "other",
        F.coalesce("odd_examples", F.array().cast("array<string>")).alias("odd_examples"),
    )


def profile_gap_overlap(records: DataFrame) -> DataFrame:
    gaps = sum((F.when(F.col(c) == "N/A", 1).otherwise(0) for c in NUMERIC_TEXT_COLUMNS), F.lit(0))
    return records.select(gaps.alias("g")).agg(
        F.count_if(F.col("g") >= 1).alias("rows_with_gap"),
        F.coalesce(F.max("g"), F.lit(0)).cast("int").alias("max_gaps"),
    ).select("rows_with_gap", "max_gaps", (F.col("max_gaps") <= 1).alias("derivable"))


def _measures(records: DataFrame) -> DataFrame:
    return records.select(*[F.col(c).alias(c) for c in MEASURE_COLUMNS]).unpivot(
        [], list(MEASURE_COLUMNS), "column_name", "raw"
    ).withColumn("x", loose_number(F.col("raw")))


# Ranges that the distinct values of a measure are split into to find its median.
MEDIAN_RANGES = 256


def exact_medians(values: DataFrame) -> DataFrame:
    """Exact median ``median_value`` of ``x`` per ``column_name``; the mean of the middle two for an even count.

    Equal values are counted first. The distinct ones are split into ranges of about the
    same size, whose totals tell which range holds the middle rank. Only that range (or
    two) is ordered, so no task sees all values, however often one of them occurs.
    """
    counted = values.where("x IS NOT NULL").groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("n"))
    shares = [i / MEDIAN_RANGES for i in range(1, MEDIAN_RANGES)]
    splits = counted.groupBy("column_name").agg(F.percentile_approx("x", shares, 10 * MEDIAN_RANGES).alias("splits"))
    # One row per measure.
    placed = counted.join(F.broadcast(splits), "column_name").select(
        "column_name", "x", "n", F.size(F.filter("splits", lambda s: s < F.col("x"))).alias("range")
    )
    column = Window.partitionBy("column_name")
    totals = placed.groupBy("column_name", "range").agg(F.sum("n").alias("held"))
    ranks = totals.select(
        "column_name",
        "range",
        "held",
        (F.sum("held").over(column.orderBy("range")) - F.col("held")).alias("before"),
        F.expr("(SUM(held) OVER (PARTITION BY column_name) + 1) DIV 2").alias("low"),
        F.expr("SUM(held) OVER (PARTITION BY column_name) DIV 2 + 1").alias("high"),
    )
    # At most two ranges per measure.
    middle = ranks.where("before < high AND before + held >= low").drop("held")
    within = Window.partitionBy("column_name", "range").orderBy("x")
    ordered = placed.join(F.broadcast(middle), ["column_name", "range"]).withColumn(
        "rank", F.col("before") + F.sum("n").over(within)
    )
    low, high = (F.min(F.when(F.col("rank") >= F.col(end), F.col("x"))) for end in ("low", "high"))
    return ordered.groupBy("column_name").agg((low * 0.5 + high * 0.5).alias("median_value"))


def profile_ranges(records: DataFrame) -> DataFrame:
    """Minimum, exact median, maximum and unparseable count per measure."""
    measures = _measures(records)
    ends = measures.groupBy("column_name").agg(
        F.min("x").alias("min_value"),
        F.max("x").alias("max_value"),
        F.count_if(F.col("x").isNull()).cast("bigint").alias("unparseable"),
    )
    return ends.join(exact_medians(measures), "column_name", "left").select(
        "column_name", "min_value", "median_value", "max_value", "unparseable"
    )


def approx_profile_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles within a rank error of 1/``accuracy``; extremes are exact."""
    qs = [0.25, 0.5, 0.75]
    agg = _measures(records).groupBy("column_name").agg(
        F.min("x").alias("q0"),
        F.percentile_approx("x", qs, accuracy).alias("mid"),
        F.max("x").alias("q4"),
    )
    return agg.select(
        "column_name",
        F.explode(
            F.array(
                F.struct(F.lit(0.0).alias("q"), F.col("q0").alias("value")),
                *[F.struct(F.lit(q).alias("q"), F.col("mid")[i].alias("value")) for i, q in enumerate(qs)],
                F.struct(F.lit(1.0).alias("q"), F.col("q4").alias("value")),
            )
        ).alias("p"),
    ).select("column_name", "p.q", "p.value")


def profile_outliers(records: DataFrame) -> DataFrame:
    q = loose_number(F.col("quantity"))
    rate = loose_number(F.col("discount_rate"))
    checks = records.agg(
        F.count_if(q < 0).alias("quantity_negative"),
        F.count_if(q > 20).alias("quantity_above_20"),
        F.count_if((rate < 0) | (rate > 1)).alias("discount_rate_outside_0_1"),
        F.count_if(loose_number(F.col("unit_price")) <= 0).alias("unit_price_not_positive"),
        F.count_if(loose_number(F.col("base_price")) <= 0).alias("base_price_not_positive"),
    )
    names = ["quantity_negative", "quantity_above_20", "discount_rate_outside_0_1",
             "unit_price_not_positive", "base_price_not_positive"]
    fixed = checks.unpivot([], names, "check_name", "rows")
    by_status = (
        records.filter((q < 0) & F.col("transaction_status").isNotNull())
        .groupBy(F.concat(F.lit("quantity_negative_status:"), title_case(F.col("transaction_status"))).alias("check_name"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return fixed.unionByName(by_status).select("check_name", F.col("rows").cast("bigint"))


def _identities(records: DataFrame) -> DataFrame:
    n = {c: loose_number(F.col(c)) for c in ("unit_price", "base_price", "discount_rate", "total_amount", "quantity", "tax_amount")}
    tests = (
        ("unit_price", n["unit_price"], F.bround(n["base_price"] * (1 - n["discount_rate"]), 2), 0.011),
        ("total_amount", n["total_amount"], F.bround(n["unit_price"] * n["quantity"], 2), 0.011),
        ("tax_amount", n["tax_amount"], n["total_amount"] * 0.19, 0.02),
    )
    out = None
    for name, lhs, rhs, tol in tests:
        part = records.select(
            F.lit(name).alias("identity"),
            (lhs.isNotNull() & rhs.isNotNull()).alias("testable"),
            (F.abs(lhs - rhs) <= tol).alias("holds"),
            F.col("transaction_status").alias("status"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def profile_identities(records: DataFrame) -> DataFrame:
    return _identities(records).groupBy("identity").agg(
        F.count_if(F.col("testable") & F.col("holds")).alias("holds"),
        F.count_if("testable").alias("testable"),
    ).select(
        "identity",
        "holds",
        "testable",
        F.when(F.col("testable") > 0, F.col("holds") / F.col("testable")).alias("share"),
    )


def profile_mismatch_by_status(records: DataFrame) -> DataFrame:
    return (
        _identities(records)
        .filter((F.col("identity") == "total_amount") & F.col("testable") & ~F.col("holds") & F.col("status").isNotNull())
        .groupBy(title_case(F.col("status")).alias("status"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def profile_customers(records: DataFrame) -> DataFrame:
    cid = loose_number(F.col("customer_id"))
    overall = records.agg(
        F.count(F.lit(1)).alias("_all"),
        F.count(cid).alias("id_rows"),
        F.min(cid).alias("id_min"),
        F.max(cid).alias("id_max"),
        F.countDistinct(cid).alias("id_distinct"),
        F.countDistinct("customer_name").alias("name_distinct"),
        F.countDistinct("customer_email").alias("email_distinct"),
    )
    per_customer = (
        records.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.countDistinct("customer_name").alias("n"),
            F.countDistinct("customer_email").alias("e"),
            F.countDistinct("customer_loyalty_status").alias("t"),
        )
        .agg(
            F.max("n").alias("max_name"), F.count_if(F.col("n") > 1).alias("multi_name"),
            F.max("e").alias("max_email"), F.count_if(F.col("e") > 1).alias("multi_email"),
            F.max("t").alias("max_tier"), F.count_if(F.col("t") > 1).alias("multi_tier"),
        )
    )
    spark = records.sparkSession
    cols = {
        "id_rows": overall.select(F.col("id_rows").cast("bigint")).scalar(),
        "id_share": overall.select(F.when(F.col("_all") > 0, F.col("id_rows") / F.col("_all"))).scalar(),
        "id_min": overall.select("id_min").scalar(),
        "id_max": overall.select("id_max").scalar(),
        "id_distinct": overall.select(F.col("id_distinct").cast("bigint")).scalar(),
        "name_distinct": overall.select(F.col("name_distinct").cast("bigint")).scalar(),
        "email_distinct": overall.select(F.col("email_distinct").cast("bigint")).scalar(),
    }
    for c in ("max_name", "multi_name", "max_email", "multi_email", "max_tier", "multi_tier"):
        cols[c] = per_customer.select(F.coalesce(F.col(c), F.lit(0)).cast("bigint")).scalar()
    return one_row(spark, **cols)


def profile_email_domains(records: DataFrame) -> DataFrame:
    e = F.col("customer_email")
    well = F.regexp_count(e, F.lit("@")) == 1
    emails = records.filter(e.isNotNull()).select(
        well.alias("ok"), F.when(well, F.lower(F.substring_index(e, "@", -1))).alias("domain")
    )
    good = emails.filter("ok").groupBy("domain").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "is_malformed", F.lit(False)
    )
    bad = (
        emails.filter(~F.col("ok"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 0)
        .select(F.lit(None).cast("string").alias("domain"), "rows", F.lit(True).alias("is_malformed"))
    )
    return good.unionByName(bad).select("domain", F.col("rows").cast("bigint"), "is_malformed")


PROFILES = {
    "completeness": profile_completeness,
    "cardinality": profile_cardinality,
    "candidate_keys": profile_candidate_keys,
    "header_conflicts": profile_header_conflicts,
    "key_formats": profile_key_formats,
    "dependencies": profile_dependencies,
    "alias_variants": profile_alias_variants,
    "date_patterns": profile_date_patterns,
    "date_order": profile_date_order,
    "timespan": profile_timespan,
    "casing_drift": profile_casing_drift,
    "value_counts": profile_value_counts,
    "numeric_text": profile_numeric_text,
    "gap_overlap": profile_gap_overlap,
    "ranges": profile_ranges,
    "outliers": profile_outliers,
    "identities": profile_identities,
    "mismatch_by_status": profile_mismatch_by_status,
    "customers": profile_customers,
    "email_domains": profile_email_domains,
}


def profile_source(records: DataFrame) -> DataFrame:
    """All profiles as one report: a section name and each result row as JSON.

    The records are read once and persisted; every profile is a small
    aggregate over them.
    """
    cached = records.persist()
    out = None
    for section, job in PROFILES.items():
        part = job(cached).select(F.lit(section).alias("section"), F.to_json(F.struct("*")).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out
