WITH h AS (SELECT company_name, sdg FROM staged_holdings
           WHERE crawl_date = (SELECT max(crawl_date) FROM staged_holdings) AND listing = 'current'
             AND company_name IS NOT NULL AND sdg IS NOT NULL),
t AS (SELECT DISTINCT company_name, regexp_replace(unnest(sdg), '^\s+|\s+$', '', 'g') AS tag FROM h)
SELECT tag, count(*) AS companies FROM t WHERE tag <> '' GROUP BY tag
