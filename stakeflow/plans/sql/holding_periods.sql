SELECT DISTINCT company_name, fund, entry, "exit",
       CAST((CAST(substr("exit", 1, 4) AS INTEGER) * 12 + CAST(substr("exit", 6, 2) AS INTEGER))
          - (CAST(substr(entry, 1, 4) AS INTEGER) * 12 + CAST(substr(entry, 6, 2) AS INTEGER)) AS INTEGER) AS months
FROM staged_holdings
WHERE crawl_date = (SELECT max(crawl_date) FROM staged_holdings) AND listing = 'divested'
  AND regexp_full_match(entry, '[0-9]{4}-(0[1-9]|1[0-2])')
  AND regexp_full_match("exit", '[0-9]{4}-(0[1-9]|1[0-2])')
