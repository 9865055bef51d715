"""How the warehouse changed over time: tier periods, monthly trend, restated revenue, fate of deliveries."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassenwerk.rules import UNKNOWN_DATE, UNKNOWN_KEY, VALID_FROM, VALID_TO

MONEY = "decimal(38,2)"


def customer_tier_history(staging: DataFrame) -> DataFrame:
    """One row per period in which a customer kept a loyalty tier, without gap or overlap.

    The last sale of a day that names a tier decides that day. Sales are first reduced to
    one row per customer and day, so a customer with very many sales adds only their days.
    """
    at = F.struct("transaction_time", "transaction_id")
    named = F.col("loyalty_status").isNotNull()
    days = (
        staging.where(F.col("customer_id") != UNKNOWN_KEY)
        .groupBy("customer_id", "transaction_date")
        .agg(F.max_by("loyalty_status", F.when(named, at)).alias("tier"), F.count(F.lit(1)).alias("lines"))
    )
    by_day = Window.partitionBy("customer_id").orderBy("transaction_date")
    known = F.last("tier", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    changes = days.withColumn("starts", F.col("tier").isNotNull() & ~F.col("tier").eqNullSafe(known))
    # Days before the first tier belong to the first period.
    period = F.greatest(F.sum(F.col("starts").cast("int")).over(by_day), F.lit(1))
    periods = (
        changes.withColumn("period", period)
        .groupBy("customer_id", "period")
        .agg(
            F.coalesce(F.max(F.when(F.col("starts"), F.col("tier"))), F.lit("Unknown")).alias("loyalty_status"),
            F.min(F.when(F.col("starts"), F.col("transaction_date"))).alias("started"),
            F.sum("lines").alias("sale_lines"),
        )
    )
    following = F.lead("started").over(Window.partitionBy("customer_id").orderBy("period"))
    return periods.select(
        "customer_id",
        "loyalty_status",
        F.when(F.col("period") == 1, F.lit(VALID_FROM)).otherwise(F.col("started")).alias("valid_from"),
        F.coalesce(F.date_sub(following, 1), F.lit(VALID_TO)).alias("valid_to"),
        following.isNull().alias("is_current"),
        "sale_lines",
    )


def monthly_revenue(net: DataFrame) -> DataFrame:
    """Net revenue per store and month from the first to the last month with sales, with the change in percent.

    Months without sales of a store appear with 0.00. The first and last month are partial
    if the sales do not reach their first or last day; changes from or to them are NULL.
    """
    dated = net.where(F.col("full_date") != F.lit(UNKNOWN_DATE))
    first, last = (dated.select(f("full_date")).scalar() for f in (F.min, F.max))
    sums = dated.groupBy("store_name", F.trunc("full_date", "month").alias("start")).agg(
        F.count(F.lit(1)).alias("line_items"), F.sum("total_amount").alias("total")
    )
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    calendar = dated.select("store_name").distinct().select("store_name", F.explode(months).alias("start"))
    begun = (F.col("start") == F.trunc(first, "month")) & (F.col("start") < first)
    unfinished = F.last_day("start") > last
    rows = calendar.join(sums, ["store_name", "start"], "left").select(
        "store_name",
        "start",
        F.coalesce("line_items", F.lit(0)).alias("line_items"),
        F.coalesce("total", F.lit(0)).cast(MONEY).alias("net_revenue"),
        (begun | unfinished).alias("is_partial"),
    )
    by_month = Window.partitionBy("store_name").orderBy("start")
    compared = rows.withColumns(
        {"previous": F.lag("net_revenue").over(by_month), "after_partial": F.lag("is_partial").over(by_month)}
    )
    # Whole cents and whole hundredths of a percent, so that rounding is exact.
    change = F.expr("CAST(ABS(net_revenue - previous) * 100 AS decimal(28,0))")
    base = F.expr("CAST(previous * 100 AS decimal(28,0))")
    hundredths = compared.select("*", change.alias("change"), base.alias("base")).withColumn(
        "steps", F.expr("IF(base > 0, (change * 20000 + base) div (base * 2), NULL)")
    )
    signed = F.when(F.col("net_revenue") < F.col("previous"), -F.col("steps")).otherwise(F.col("steps"))
    return hundredths.select(
        "store_name",
        F.date_format("start", "yyyy-MM").alias("month"),
        "line_items",
        "net_revenue",
        F.when(~F.col("is_partial") & ~F.col("after_partial"), signed * F.lit(Decimal("0.01"))).cast(MONEY).alias("change_pct"),
        "is_partial",
    )


def revenue_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Net revenue per month in two states of the warehouse, and the lines that make the difference.

    ``before`` and ``after`` hold net revenue lines. A line is followed by its transaction;
    one whose date moved to another month is removed from one and added to the other.
    """
    def lines(net: DataFrame, new: bool) -> DataFrame:
        month = F.date_format("full_date", "yyyy-MM").alias("month")
        return net.select(month, "transaction_id", "total_amount", F.lit(new).alias("new"))

    old, new = ~F.col("new"), F.col("new")
    paired = (
        lines(before, False)
        .unionByName(lines(after, True))
        .groupBy("month", "transaction_id")
        .agg(
            F.bool_or(old).alias("was"),
            F.bool_or(new).alias("is"),
            F.max(F.when(old, F.col("total_amount"))).alias("old"),
            F.max(F.when(new, F.col("total_amount"))).alias("new"),
        )
    )

    def revenue(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(MONEY)

    return paired.groupBy("month").agg(
        revenue("old").alias("revenue_before"),
        revenue("new").alias("revenue_after"),
        (revenue("new") - revenue("old")).cast(MONEY).alias("revenue_change"),
        F.count_if(~F.col("was")).alias("lines_added"),
        F.count_if(~F.col("is")).alias("lines_removed"),
        F.count_if(F.col("was") & F.col("is") & ~F.col("old").eqNullSafe(F.col("new"))).alias("lines_changed"),
    )


def trace_deliveries(status: DataFrame, conformed: DataFrame, candidates: DataFrame, net: DataFrame) -> DataFrame:
    """What became of every record of every delivered file, and the net revenue it brought.

    ``status`` is the verdict on the files of this run, ``conformed`` the raw history and
    ``candidates`` its current versions and keyless rows, with the reason where one was
    rejected. Each record counts once: refused with its file, repeated, quarantined,
    superseded or staged.
    """
    # Rows landed by this run; older ones may come from files of the same name.
    new = F.col("_history_rank.tier") == 1
    rejected = F.col("reason_code").isNotNull()
    file = F.col("_source_file").alias("file_name")
    landed = conformed.where(new).groupBy(file).agg(F.count(F.lit(1)).alias("landed"))
    current = candidates.where(new).select(file, "transaction_id", rejected.alias("rejected"))
    outcome = current.groupBy("file_name").agg(
        F.count_if("rejected").alias("rows_quarantined"), F.count_if(~F.col("rejected")).alias("rows_staged")
    )
    revenue = (
        net.select("transaction_id", "total_amount")
        .join(current.where("NOT rejected"), "transaction_id")
        .groupBy("file_name")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    traced = status
    for part in (landed, outcome, revenue):
        traced = traced.join(part, "file_name", "left")

    def n(column: str) -> Column:
        return F.coalesce(column, F.lit(0)).cast("bigint")

    return traced.select(
        "file_name",
        "declared_records",
        "rows_read",
        (F.col("declared_records") - F.col("rows_read")).alias("rows_missing"),
        F.when(F.col("accepted"), 0).otherwise(F.col("rows_read")).cast("bigint").alias("rows_refused"),
        F.when(F.col("accepted"), F.col("rows_read") - n("landed")).otherwise(0).cast("bigint").alias("rows_repeated"),
        n("rows_quarantined").alias("rows_quarantined"),
        (n("landed") - n("rows_quarantined") - n("rows_staged")).alias("rows_superseded"),
        n("rows_staged").alias("rows_staged"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("net_revenue"),
    )
