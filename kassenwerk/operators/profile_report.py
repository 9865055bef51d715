"""The profile of a delivered extract as a Markdown document for data stewards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassenwerk.operators.profiling import PROFILES

# Titles in the order of the document, each with the profiles it shows.
SECTIONS = (
    ("Shape and completeness", ("completeness",)),
    ("Candidate keys", ("candidate_keys", "header_conflicts", "key_formats")),
    ("Functional dependencies", ("dependencies", "alias_variants")),
    ("Date formats", ("date_patterns", "date_order")),
    ("Time span", ("timespan",)),
    ("Categorical drift", ("casing_drift", "value_counts")),
    ("Numeric columns stored as text", ("numeric_text", "gap_overlap")),
    ("Value ranges and outliers", ("ranges", "outliers")),
    ("Internal arithmetic consistency", ("identities", "mismatch_by_status")),
    ("Customer columns (PII-safe summary)", ("customers", "email_domains")),
    ("Cardinality", ("cardinality",)),
)


def _cell(field: T.StructField) -> Column:
    """A value as table text: shares in percent, counts with thousands separated, nothing that ends a cell."""
    value = F.col(f"`{field.name}`")
    if field.name.endswith("share"):
        text = F.concat(F.format_number(value * 100, 1), F.lit(" %"))
    elif isinstance(field.dataType, T.IntegralType):
        text = F.format_number(value, 0)
    elif isinstance(field.dataType, T.ArrayType):
        text = F.array_join(value.cast("array<string>"), ", ")
    else:
        text = value.cast("string")
    escaped = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))
    return F.coalesce(F.regexp_replace(escaped, r"\r\n|[\n\r\x0b\x0c\x85  ]", "<br>"), F.lit(""))


def markdown_table(df: DataFrame) -> DataFrame:
    """One row with ``df`` as a Markdown table, in the order of its rows."""
    line = F.concat(F.lit("| "), F.concat_ws(" | ", *map(_cell, df.schema)), F.lit(" |"))
    lines = df.select(F.monotonically_increasing_id().alias("place"), line.alias("line"))
    rows = F.transform(F.array_sort(F.collect_list(F.struct("place", "line"))), lambda row: row["line"])
    head = [f"| {' | '.join(df.columns)} |", "|" + " --- |" * len(df.columns)]
    return lines.agg(F.array_join(F.concat(F.array(*map(F.lit, head)), rows), "\n").alias("markdown"))


def profile_report_markdown(records: DataFrame) -> DataFrame:
    """``section_no``, ``title`` and ``markdown`` of every section; profiles show no customer's name or address."""
    parts = None
    for number, (title, profiles) in enumerate(SECTIONS, 1):
        for place, name in enumerate(profiles):
            caption = f"**{name.replace('_', ' ').capitalize()}**\n\n"
            part = markdown_table(PROFILES[name](records)).select(
                F.lit(number).alias("section_no"),
                F.lit(title).alias("title"),
                F.struct(F.lit(place).alias("place"), F.concat(F.lit(caption), "markdown").alias("text")).alias("part"),
            )
            parts = part if parts is None else parts.unionByName(part)
    tables = F.transform(F.array_sort(F.collect_list("part")), lambda part: part["text"])
    heading = F.concat(F.lit("## "), "title")
    return parts.groupBy("section_no", "title").agg(F.array_join(tables, "\n\n").alias("tables")).select(
        "section_no", "title", F.concat(heading, F.lit("\n\n"), "tables").alias("markdown")
    )


def write_report(report: DataFrame, folder: str) -> None:
    """All sections in order as one UTF-8 file in ``folder``."""
    text = F.concat("markdown", F.lit("\n"))
    report.repartition(1).sortWithinPartitions("section_no").select(text).write.text(folder)
