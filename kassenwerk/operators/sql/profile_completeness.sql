-- Missing values (an empty field is missing) per delivered column that has any, with table size.
WITH base AS (SELECT coalesce(COLUMNS(* EXCLUDE (source_file, source_line)), '') FROM sales_feed),
long AS (UNPIVOT base ON COLUMNS(*) INTO NAME column_name VALUE v),
n AS (SELECT count(*) AS total_rows FROM sales_feed)
SELECT column_name, count(*) FILTER (WHERE v = '') AS missing,
       (count(*) FILTER (WHERE v = '')) / max(n.total_rows) AS share,
       max(n.total_rows) AS total_rows, 38 AS total_columns
FROM long, n
GROUP BY column_name
HAVING count(*) FILTER (WHERE v = '') > 0
