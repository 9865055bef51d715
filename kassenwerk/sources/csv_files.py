"""Reading delivered CSV export files from a landing folder.

The reader returns the same two tables a load run works from:

* a manifest with one row per file (``file_name``, ``header_line``,
  ``delivered_at``, ``byte_size``), empty files included; and
* the records, one row per data record with a value, with the 38 contract columns
  bound by header name and the lineage ``source_file`` / ``source_line``.

Fields follow RFC 4180, so a quoted value may hold commas, doubled quotes and line
breaks. Large files are still read in splits: a line continues a record exactly if an
odd number of quotes precedes it in its file, and that number is the sum over earlier
splits plus the running sum within its own. Only lines of records that span several
lines are brought together; no task needs more than one split or one record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassenwerk.functions.text import blank_to_null, col_of, strip_edges
from kassenwerk.schemas import FEED_COLUMNS
from kassenwerk.session import stored

# One field with the comma before it: in quotes, which it may double inside, or without any.
_FIELD = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'


def csv_fields(record) -> Column:
    """The values of a CSV record as an array, quotes removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), col_of(record)), F.lit(_FIELD), F.lit(1))

    def unquoted(value: Column) -> Column:
        inner = F.replace(value.substr(F.lit(2), F.length(value) - 2), F.lit('""'), F.lit('"'))
        return F.when(value.startswith('"'), inner).otherwise(value)

    return F.transform(raw, unquoted)


def header_names(header_line) -> Column:
    """Header names as compared with the contract: BOM and quotes removed, white space trimmed."""
    return F.transform(csv_fields(F.regexp_replace(col_of(header_line), "^\\ufeff", "")), strip_edges)


def literal_path(path: str) -> str:
    """``path`` written so that readers do not take characters of its name for a pattern."""
    return "".join(f"\\{c}" if c in "\\[]{}*?^" else c for c in path)


def _listing(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Path, name, time and size of every file. Readers give no row for an empty one, so these are looked up."""
    files = spark.read.format("binaryFile").load(list(paths))
    found = files.select(
        # The same form of the path as the text reader gives, whatever the name holds.
        F.col("_metadata.file_path").alias("path"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("modificationTime").alias("delivered_at"),
        F.col("length").alias("byte_size"),
    )
    filled = {row.path for row in files.select("path").collect()}
    jvm, empty = spark._jvm, []
    for address in files.inputFiles():
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(address))
        if path.toString() not in filled:
            status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
            empty.append((address, path.getName(), status.getModificationTime()))
    rest = spark.createDataFrame(empty, "path string, file_name string, at long")
    return found.unionByName(
        rest.select("path", "file_name", F.timestamp_millis("at").alias("delivered_at"), F.lit(0).cast("long").alias("byte_size"))
    )


def _numbered_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Every record, as text without its line end, and its 1-based number within its file."""
    value = F.col("value")
    lines = spark.read.option("lineSep", "\n").text(list(paths)).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("pos"),
        "value",
        (F.length(value) - F.length(F.replace(value, F.lit('"')))).alias("quotes"),
    )
    in_split = Window.partitionBy("path", "split").orderBy("pos")
    earlier_lines = in_split.rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("before", F.coalesce(F.sum("quotes").over(earlier_lines), F.lit(0)))

    # Where records begin in a split depends on whether it begins within quotes.
    earlier_splits = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)

    def so_far(column: str) -> Column:
        return F.coalesce(F.sum(column).over(earlier_splits), F.lit(0))

    splits = (
        lines.groupBy("path", "split")
        .agg(
            F.sum("quotes").alias("quotes"),
            F.count_if(F.col("before") % 2 == 0).alias("if_closed"),
            F.count_if(F.col("before") % 2 == 1).alias("if_open"),
        )
        .withColumn("open", so_far("quotes") % 2)
        .withColumn("begun", F.when(F.col("open") == 0, F.col("if_closed")).otherwise(F.col("if_open")))
        .select("path", "split", "open", so_far("begun").alias("earlier"))
    )
    begins = (F.col("before") + F.col("open")) % 2 == 0
    begun = F.sum(begins.cast("long")).over(in_split.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = lines.join(splits, ["path", "split"]).select(
        "path", "split", "pos", "value", (F.col("earlier") + begun).alias("record_no"),
        (begins & (F.col("quotes") % 2 == 0)).alias("whole"),
    )
    parts = F.array_sort(F.collect_list(F.struct("split", "pos", "value")))
    joined = (
        numbered.where("NOT whole")
        .groupBy("path", "record_no")
        .agg(F.array_join(F.transform(parts, lambda part: part["value"]), "\n").alias("value"))
    )
    records = numbered.where("whole").select("path", "record_no", "value").unionByName(joined)
    return records.withColumn("value", F.regexp_replace("value", r"\r\z", ""))


def scan_csv_as_text(
    spark: SparkSession, paths: Sequence[str], store: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read export CSV files; returns ``(manifest, records)``.

    Values are text as delivered, never coerced or trimmed; an empty field is NULL, a
    short record is padded with NULLs, and fields beyond the header are ignored.
    ``source_line`` is the number of the record in its file, the header being 1. Records
    without any value are skipped, but still count. A missing contract column is NULL in
    every record of that file; ``landing.file_status`` reports such files, so that landing
    can refuse them. Paths are patterns; ``literal_path`` gives the one of a single file.

    With ``store`` both tables are written to the shared folder and read back. Jobs that
    use them several times then parse the files once, and their plans stay small.
    """

    def kept(df: DataFrame, name: str) -> DataFrame:
        return stored(df, name) if store else df

    records = kept(_numbered_records(spark, paths), "csv-lines")
    headers = records.where("record_no = 1").select("path", F.col("value").alias("header_line"))
    manifest = kept(_listing(spark, paths).join(headers, "path", "left"), "csv-files")
    data = (
        records.where("record_no > 1")
        .join(manifest.select("path", "file_name", header_names("header_line").alias("names")), "path")
        .select("file_name", "record_no", "names", csv_fields("value").alias("fields"))
    )
    place = {c: F.array_position("names", c).cast("int") for c in FEED_COLUMNS}
    bound = data.where(F.exists("fields", lambda v: strip_edges(v) != "")).select(
        *[blank_to_null(F.when(at > 0, F.try_element_at("fields", at))).alias(c) for c, at in place.items()],
        F.col("file_name").alias("source_file"),
        F.col("record_no").alias("source_line"),
    )
    return manifest.select("file_name", "header_line", "delivered_at", "byte_size"), kept(bound, "csv-records")
