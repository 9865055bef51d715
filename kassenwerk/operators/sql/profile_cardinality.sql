-- Exact distinct non-empty values per delivered column; personal columns are marked, never shown.
WITH base AS (SELECT coalesce(COLUMNS(* EXCLUDE (source_file, source_line)), '') FROM sales_feed),
long AS (UNPIVOT base ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT column_name, count(DISTINCT nullif(v, '')) AS distinct_values,
       column_name IN ('customer_name', 'customer_email') AS is_personal
FROM long
GROUP BY column_name
