-- The discount-applied marker read as a boolean in English and German spellings.
SELECT source_file, source_line,
       CASE WHEN lower(trim(regexp_replace(discount_applied, '\s+', ' ', 'g'))) IN ('true', 't', 'yes', 'y', '1', 'ja') THEN true
            WHEN lower(trim(regexp_replace(discount_applied, '\s+', ' ', 'g'))) IN ('false', 'f', 'no', 'n', '0', 'nein') THEN false
       END AS discount_applied
FROM sales_feed
