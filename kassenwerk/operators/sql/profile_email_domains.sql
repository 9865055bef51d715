-- Rows per domain of addresses with exactly one '@', and one row counting the malformed ones.
WITH e AS (
  SELECT customer_email AS v, length(customer_email) - length(replace(customer_email, '@', '')) AS ats
  FROM sales_feed WHERE nullif(customer_email, '') IS NOT NULL
)
SELECT lower(split_part(v, '@', 2)) AS domain, count(*) AS rows, false AS is_malformed FROM e WHERE ats = 1 GROUP BY 1
UNION ALL
SELECT NULL, count(*), true FROM e WHERE ats <> 1 HAVING count(*) > 0
