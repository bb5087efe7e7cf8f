WITH h AS (SELECT DISTINCT company_name, fund, entry, "exit" FROM staged_holdings
           WHERE crawl_date = (SELECT max(crawl_date) FROM staged_holdings)),
ev AS (SELECT regexp_extract(entry, '^([0-9]{4})', 1) AS y, 1 AS e, 0 AS x FROM h
       UNION ALL SELECT regexp_extract("exit", '^([0-9]{4})', 1), 0, 1 FROM h)
SELECT CAST(y AS INTEGER) AS year, CAST(sum(e) AS BIGINT) AS entries, CAST(sum(x) AS BIGINT) AS exits
FROM ev WHERE y IS NOT NULL AND y <> '' GROUP BY 1
