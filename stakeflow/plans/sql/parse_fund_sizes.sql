WITH f AS (SELECT DISTINCT fund, size FROM staged_funds WHERE crawl_date = (SELECT max(crawl_date) FROM staged_funds)),
t AS (SELECT fund, size, regexp_replace(size, '^\s+|\s+$', '', 'g') AS s FROM f),
m AS (SELECT fund, size, s,
             regexp_full_match(s, '([A-Z]{3}) ([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?(m|bn)') AS ok FROM t)
SELECT fund, size,
       CASE WHEN ok THEN substr(s, 1, 3) END AS currency,
       CASE WHEN ok THEN CAST(CAST(replace(regexp_extract(s, '^[A-Z]{3} ([0-9.,]+)', 1), ',', '') AS DECIMAL(30,6))
                         * CASE WHEN s LIKE '%bn' THEN 1000 ELSE 1 END AS DECIMAL(18,3)) END AS amount_millions
FROM m
