-- How many of quantity, unit price and total are the literal gap token per record.
WITH g AS (
  SELECT (CASE WHEN quantity = 'N/A' THEN 1 ELSE 0 END)
       + (CASE WHEN unit_price = 'N/A' THEN 1 ELSE 0 END)
       + (CASE WHEN total_amount = 'N/A' THEN 1 ELSE 0 END) AS gaps
  FROM sales_feed
)
SELECT count(*) FILTER (WHERE gaps >= 1) AS rows_with_gap,
       CAST(coalesce(max(gaps), 0) AS INTEGER) AS max_gaps,
       coalesce(max(gaps), 0) <= 1 AS derivable
FROM g
