WITH h AS (SELECT company_name, sector, regexp_replace(country, '^\s+|\s+$', '', 'g') AS country
           FROM staged_holdings
           WHERE crawl_date = (SELECT max(crawl_date) FROM staged_holdings) AND listing = 'current'
             AND company_name IS NOT NULL)
SELECT 'sector_country' AS level, sector, country, count(DISTINCT company_name) AS companies FROM h GROUP BY sector, country
UNION ALL SELECT 'sector', sector, NULL, count(DISTINCT company_name) FROM h GROUP BY sector
UNION ALL SELECT 'all', NULL, NULL, count(DISTINCT company_name) FROM h
