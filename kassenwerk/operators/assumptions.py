"""What net revenue would be if an assumption about the delivered data were wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassenwerk.functions.parsing import parse_date_other_order
from kassenwerk.functions.text import clean_text
from kassenwerk.rules import FLAG_BITS, NET_REVENUE_MASK

MONEY = "decimal(38,2)"
DOCUMENTED = "documented"


def other_dates(winners: DataFrame, history: DataFrame) -> DataFrame:
    """Transactions whose delivered date can be read in the other order of day and month, with that date.

    ``winners`` holds the current version of each transaction, ``history`` the raw rows.
    """
    other = history.select("_row_hash", parse_date_other_order(clean_text("transaction_date")).alias("other_date"))
    return winners.select("transaction_id", "_row_hash").join(other.where("other_date IS NOT NULL"), "_row_hash").drop("_row_hash")


def revenue_sensitivity(staging: DataFrame, others: DataFrame, mask: int = NET_REVENUE_MASK) -> DataFrame:
    """Monthly net revenue as documented and with one assumption changed at a time.

    * ``other_date_order``: slash dates are month first and dash dates day first;
    * ``delivered_total``: the delivered line total is right where it differs from quantity times price;
    * ``real_store``: the placeholder store is a real one.

    ``others`` names the transactions that have another date (see ``other_dates``). A month
    found under any assumption appears under all of them.
    """
    bits = {name: bit for name, bit in FLAG_BITS}
    date, total = F.col("transaction_date"), F.col("total_amount")
    scenarios = {
        DOCUMENTED: (date, total, mask),
        "other_date_order": (F.coalesce("other_date", date), total, mask),
        "delivered_total": (date, F.col("total_amount_raw"), mask & ~bits["total_mismatch"]),
        "real_store": (date, total, mask & ~bits["placeholder_store"]),
    }
    lines = staging.where("transaction_status = 'Completed'").join(others, "transaction_id", "left")
    readings = F.array(
        *[
            F.struct(
                F.lit(name).alias("scenario"),
                F.date_format(day, "yyyy-MM").alias("month"),
                amount.alias("revenue"),
                (F.col("dq_flags").bitwiseAND(flags) == 0).alias("counts"),
            )
            for name, (day, amount, flags) in scenarios.items()
        ]
    )
    read = lines.select(F.inline(readings)).where("counts")
    own = {name: F.col("scenario") == name for name in scenarios}
    months = read.groupBy("month").agg(
        *[
            F.struct(
                F.lit(name).alias("scenario"),
                F.count_if(own[name]).alias("line_items"),
                F.coalesce(F.sum(F.when(own[name], F.col("revenue"))), F.lit(0)).cast(MONEY).alias("net_revenue"),
            ).alias(name)
            for name in scenarios
        ]
    )
    documented = F.col(DOCUMENTED)["net_revenue"].alias("documented_revenue")
    return months.select("month", documented, F.inline(F.array(*scenarios))).select(
        "scenario",
        "month",
        "line_items",
        "net_revenue",
        (F.col("net_revenue") - F.col("documented_revenue")).cast(MONEY).alias("difference"),
    )
