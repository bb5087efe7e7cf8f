WITH h AS (SELECT * FROM staged_holdings WHERE crawl_date = (SELECT max(crawl_date) FROM staged_holdings))
SELECT company_name, fund, count(*) AS rows,
       count(DISTINCT (company_name, sector, country, fund, entry, "exit", sdg, listing, crawl_date)) AS variants,
       list_sort(list_distinct(list(listing))) AS listings
FROM h GROUP BY company_name, fund HAVING count(*) > 1
