"""Landing: validate headers, fingerprint records and append only unseen content.

The raw table is insert-only and keyed by the record fingerprint, so landing
the same content twice (a re-run, a restart, or a re-sent file under another
name) adds nothing. Inputs are a manifest of delivered files (``file_name``,
``header_line``, ``delivered_at``) and their records as the CSV reader sees
them (38 text columns plus ``source_file`` / ``source_line``).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassenwerk.functions.hashing import row_hash
from kassenwerk.functions.keys import max_key
from kassenwerk.functions.text import clean_text
from kassenwerk.schemas import FEED_COLUMNS, LEDGER_COLUMNS, names
from kassenwerk.sources.csv_files import header_names

log = logging.getLogger(__name__)

# Files named in the log by one run; header_drift and the ledger hold all of them.
REPORTED_FILES = 100


def _contract() -> Column:
    return F.array(*[F.lit(c) for c in FEED_COLUMNS])


def _no_names() -> Column:
    return F.array().cast("array<string>")


STATUS_SUCCEEDED = "succeeded"
STATUS_RUNNING = "running"
REASON_LIMIT = 200


def header_drift(manifest: DataFrame) -> DataFrame:
    """Per file: contract columns its header lacks and unexpected names it carries."""
    present = header_names("header_line")
    missing = F.when(F.col("header_line").isNull(), F.array_sort(_contract())).otherwise(
        F.array_sort(F.array_except(_contract(), present))
    )
    unexpected = F.when(F.col("header_line").isNull(), _no_names()).otherwise(
        F.array_sort(F.array_except(present, _contract()))
    )
    return manifest.select(
        "file_name",
        missing.alias("missing_columns"),
        unexpected.alias("unexpected_columns"),
        (F.size(missing) > 0).alias("is_fatal"),
    )


def with_fingerprint(records: DataFrame) -> DataFrame:
    """Adds ``_row_hash``, the content fingerprint of the 38 values in contract order."""
    return records.withColumn("_row_hash", row_hash(FEED_COLUMNS))


def row_fingerprint(records: DataFrame) -> DataFrame:
    return records.select("source_file", "source_line", row_hash(FEED_COLUMNS).alias("_row_hash"))


def _file_order(manifest: DataFrame) -> DataFrame:
    """Manifest with ``file_seq``: 1, 2, ... in (delivered_at, file_name) order.

    The manifest has one row per delivered file, so ordering it globally is
    cheap next to the records.
    """
    seq = F.row_number().over(Window.orderBy("delivered_at", "file_name"))
    return manifest.withColumn("file_seq", seq)


def file_status(manifest: DataFrame, records: DataFrame) -> DataFrame:
    """Per file: order, record count, header verdict and whether it may land."""
    counts = records.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows_read")
    )
    drift = header_drift(manifest)
    reason = (
        F.when(F.col("header_line").isNull(), F.lit("empty file: no header and no records"))
        .when(
            F.col("is_fatal"),
            F.concat(F.lit("missing columns: "), F.array_join("missing_columns", ", ")),
        )
        .when(F.col("rows_read") == 0, F.lit("header only: no data records"))
    )
    return (
        _file_order(manifest)
        .join(drift, "file_name")
        .join(counts, "file_name", "left")
        .withColumn("rows_read", F.coalesce("rows_read", F.lit(0)).cast("bigint"))
        .withColumn("failure", F.substring(reason, 1, REASON_LIMIT))
        .withColumn("accepted", F.col("failure").isNull())
    )


def report_files(status: DataFrame) -> None:
    """Log a warning for each refused file, with the reason, and for unexpected header columns."""
    odd = status.where((F.size("unexpected_columns") > 0) | ~F.col("accepted"))
    for row in odd.orderBy("file_seq").limit(REPORTED_FILES).collect():
        if row["failure"]:
            log.warning("%s was refused: %s", row["file_name"], row["failure"])
        if row["unexpected_columns"]:
            log.warning("%s has unexpected columns: %s", row["file_name"], ", ".join(row["unexpected_columns"]))


def accepted_records(records: DataFrame, status: DataFrame) -> DataFrame:
    """Records of the files that may land, every one with its file and record number."""
    accepted = status.where("accepted").select(F.col("file_name").alias("source_file"))
    return records.join(accepted, "source_file").select(
        F.col("source_file").alias("file_name"), "source_line", *FEED_COLUMNS
    )


def dedup_first_seen(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per fingerprint: its first record and the number of copies.

    First means the earliest file in (delivered_at, file_name) order, then the
    smallest line. The aggregate combines per partition before shuffling, so a
    fingerprint repeated on a third of all records costs no more than others.
    """
    order = manifest.select(F.col("file_name").alias("source_file"), "delivered_at")
    first = F.min(
        F.struct(
            F.col("delivered_at").isNull(),
            "delivered_at",
            "source_file",
            "source_line",
        )
    )
    return (
        with_fingerprint(records)
        .join(order, "source_file", "left")
        .groupBy("_row_hash")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
        .select(
            "_row_hash",
            F.col("first.source_file").alias("source_file"),
            F.col("first.source_line").alias("source_line"),
            "copies",
        )
    )


def repeated_fingerprints(records: DataFrame, landed_hashes: DataFrame) -> DataFrame:
    """64-bit hashes of the fingerprints that more than one record or landed row carries.

    Counting needs a few bytes per record. Two fingerprints may share a hash; both are listed then.
    """
    short = F.xxhash64("_row_hash").alias("_short_hash")
    hashes = with_fingerprint(records).select(short).unionByName(landed_hashes.select(short))
    return hashes.groupBy("_short_hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("_short_hash")


def first_seen_new(
    records: DataFrame,
    status: DataFrame,
    landed_hashes: DataFrame,
    repeated: DataFrame | None = None,
    values: Sequence[str] = FEED_COLUMNS,
) -> DataFrame:
    """Records of accepted files whose fingerprint is new, one per fingerprint.

    Each keeps its first occurrence (earliest accepted file, then line) and
    the ``values`` as read. ``landed_hashes`` holds the ``_row_hash`` column of
    the raw table. Only records of the ``repeated`` fingerprints have to be sorted
    and compared. All others are new and stay where they are. Without
    ``repeated`` every record is compared.
    """
    accepted = status.filter("accepted").select(
        F.col("file_name").alias("source_file"), "file_seq", "delivered_at"
    )
    found = with_fingerprint(records).join(F.broadcast(accepted), "source_file")
    layout = ["file_seq", "source_line", *values, "delivered_at", "source_file"]
    short = F.xxhash64("_row_hash").alias("_short_hash")
    hashed = found.select("_row_hash", *layout, short)
    compared = hashed if repeated is None else hashed.join(repeated, "_short_hash", "left_semi")
    firsts = compared.groupBy("_row_hash").agg(F.min(F.struct(*layout)).alias("r"))
    fresh = firsts.join(landed_hashes.select("_row_hash"), "_row_hash", "left_anti").select("_row_hash", "r.*")
    if repeated is not None:
        single = hashed.join(repeated, "_short_hash", "left_anti")
        fresh = single.select(*fresh.columns).unionByName(fresh)
    return fresh.select(
        "file_seq",
        "_row_hash",
        F.col("source_line").alias("_source_line_no"),
        F.col("delivered_at").alias("_delivered_at"),
        *values,
        F.col("source_file").alias("_source_file"),
    )


def land_sales_files(
    records: DataFrame,
    manifest: DataFrame,
    landed_hashes: DataFrame,
    ingested_at: Column | None = None,
    repeated: DataFrame | None = None,
) -> DataFrame:
    """Rows to append to the raw table: unseen fingerprints of accepted files.

    ``ingested_at`` is one timestamp for the whole run (default: the query's
    current timestamp). Running again over the same files and the result
    adds nothing. Large deliveries pass their stored ``repeated_fingerprints``, so
    that only copies are moved and sorted.
    """
    ts = ingested_at if ingested_at is not None else F.current_timestamp()
    status = file_status(manifest, records)
    new = first_seen_new(records, status, landed_hashes, repeated)
    return new.select(
        "_row_hash",
        "_source_file",
        "_source_line_no",
        *FEED_COLUMNS,
        ts.alias("_ingested_at"),
        "_delivered_at",
        "file_seq",
    )


RAW_COLUMNS = ("_row_hash", "_source_file", "_source_line_no", *FEED_COLUMNS, "_ingested_at")


def landing_counts(records: DataFrame, manifest: DataFrame, landed_hashes: DataFrame) -> DataFrame:
    """Per accepted file, in landing order: records read, newly landed, already present.

    ``raw_total`` is the raw table's size after the file: the rows landed
    before this run plus all rows landed up to and including the file.
    """
    status = file_status(manifest, records)
    new = first_seen_new(records, status, landed_hashes, values=())
    per_file = new.groupBy("file_seq").agg(F.count(F.lit(1)).alias("rows_landed"))
    before = landed_hashes.select(F.count(F.lit(1))).scalar()
    running = Window.orderBy("file_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        status.filter("accepted")
        .join(per_file, "file_seq", "left")
        .withColumn("rows_landed", F.coalesce("rows_landed", F.lit(0)).cast("bigint"))
        .select(
            "file_name",
            "rows_read",
            "rows_landed",
            (F.col("rows_read") - F.col("rows_landed")).alias("rows_already_present"),
            (F.col("rows_landed") == 0).alias("is_noop"),
            (before + F.sum("rows_landed").over(running)).cast("bigint").alias("raw_total"),
            "file_seq",
        )
    )


def load_ledger(
    records: DataFrame,
    manifest: DataFrame,
    landed_hashes: DataFrame,
    load_batches: DataFrame,
) -> DataFrame:
    """One closed ledger entry per delivered file of this run.

    Batch ids continue above every id in ``load_batches`` in landing order. A
    refused file records ``failed: `` and its reason; counts are NULL then.
    """
    status = file_status(manifest, records)
    counts = landing_counts(records, manifest, landed_hashes).select("file_name", "rows_landed")
    base = max_key(load_batches, "batch_id")
    ok = F.col("accepted")
    return (
        status.join(counts, "file_name", "left")
        .select(
            (base + F.col("file_seq")).cast("bigint").alias("batch_id"),
            F.col("file_name").alias("source_file"),
            ok.alias("succeeded"),
            F.when(ok, F.lit(STATUS_SUCCEEDED))
            .otherwise(F.concat(F.lit("failed: "), F.col("failure")))
            .alias("status"),
            F.when(ok, F.col("rows_read")).cast("bigint").alias("rows_extracted"),
            F.when(ok, F.col("rows_landed")).cast("bigint").alias("rows_landed"),
            "delivered_at",
            "file_seq",
        )
    )


def latest_attempts(load_batches: DataFrame) -> DataFrame:
    """Per file: its latest attempt (greatest started_at, then batch_id) and attempt count."""
    last = F.max_by(F.struct("batch_id", "status"), F.struct("started_at", "batch_id"))
    return load_batches.groupBy("source_file").agg(
        last.alias("last"), F.count(F.lit(1)).alias("attempts")
    )


def restart_interrupted_loads(load_batches: DataFrame) -> DataFrame:
    """Files whose latest attempt did not succeed (stuck ``running`` or failed)."""
    return (
        latest_attempts(load_batches)
        .filter(F.col("last.status") != STATUS_SUCCEEDED)
        .select(
            "source_file",
            F.col("last.batch_id").alias("last_batch_id"),
            F.col("last.status").alias("last_status"),
            "attempts",
            (F.col("last.status") == STATUS_RUNNING).alias("stuck"),
        )
    )


def recent_batches(load_batches: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest ledger rows by batch id, newest first."""
    return load_batches.select(*names(LEDGER_COLUMNS)).orderBy(F.col("batch_id").desc()).limit(n)


def raw_history(landed: DataFrame, new_rows: DataFrame | None) -> DataFrame:
    """All raw rows with ``_history_rank``, a sortable struct in arrival order.

    Rows landed earlier come first, by ingest time, then delivery time where it was
    stored, then file, then line; rows landed by this run follow in landing order
    (delivery time, file name, line).
    """
    old = landed.select(
        *RAW_COLUMNS,
        F.struct(
            F.lit(0).alias("tier"),
            F.col("_ingested_at").alias("ingested_at"),
            F.col("_delivered_at").alias("delivered_at"),
            F.col("_source_file").alias("file"),
            F.col("_source_line_no").alias("line"),
        ).alias("_history_rank"),
    )
    if new_rows is None:
        return old
    new = new_rows.select(
        *RAW_COLUMNS,
        F.struct(
            F.lit(1).alias("tier"),
            F.col("_ingested_at").alias("ingested_at"),
            F.col("_delivered_at").alias("delivered_at"),
            F.col("_source_file").alias("file"),
            F.col("_source_line_no").alias("line"),
        ).alias("_history_rank"),
    )
    return old.unionByName(new)


def cleaned_key(c: str = "transaction_id") -> Column:
    return clean_text(c)
