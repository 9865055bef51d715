"""The Markdown profile holds every row of every profile and no customer."""

import glob
import re

from kassenwerk import jobs
from kassenwerk.operators.profile_report import SECTIONS, markdown_table


def test_values_cannot_break_a_table(spark):
    # Made-up values for the test.
    rows = [("a|b", 1234567, 0.1234, ["x", "y\r\nz"]), (None, None, None, [])]
    table = markdown_table(spark.createDataFrame(rows, "name string, n long, share double, examples array<string>"))
    assert table.first().markdown.split("\n") == [
        "| name | n | share | examples |",
        "| --- | --- | --- | --- |",
        r"| a\|b | 1,234,567 | 12.3 % | x, y<br>z |",
        "|  |  |  |  |",
    ]


def test_report_is_written_whole_and_names_no_customer(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    report = jobs.profile_report_markdown(spark, folder, str(tmp_path / "report")).orderBy("section_no").collect()
    assert [(r.section_no, r.title) for r in report] == [(i, title) for i, (title, _) in enumerate(SECTIONS, 1)]
    for section in report:
        tables = re.split(r"\n\n\*\*.*\*\*\n\n", section.markdown)
        assert tables[0] == f"## {section.title}"
        for name, table in zip(SECTIONS[section.section_no - 1][1], tables[1:], strict=True):
            assert len(table.split("\n")) == 2 + getattr(jobs, f"profile_{name}")(spark, folder).count(), name
    (written,) = glob.glob(str(tmp_path / "report" / "part-*"))
    text = open(written, encoding="utf-8").read()
    assert text == "".join(f"{r.markdown}\n\n" for r in report)
    customers = spark.read.parquet(f"{folder}/sales_feed.parquet").select("customer_name", "customer_email").distinct()
    for row in customers.collect():
        assert all(len(v or "") < 5 or v not in text for v in row if v != "Gast")
