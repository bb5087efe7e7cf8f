WITH h AS (SELECT * FROM staged_holdings WHERE crawl_date = (SELECT max(crawl_date) FROM staged_holdings)
             AND company_name IS NOT NULL AND fund IS NOT NULL),
c AS (SELECT fund,
             count(DISTINCT CASE WHEN listing = 'current' THEN company_name END) AS current_companies,
             count(DISTINCT CASE WHEN listing = 'divested' THEN company_name END) AS divested_companies
      FROM h GROUP BY fund),
m AS (SELECT fund, avg((CAST(substr("exit", 1, 4) AS INTEGER) * 12 + CAST(substr("exit", 6, 2) AS INTEGER))
                     - (CAST(substr(entry, 1, 4) AS INTEGER) * 12 + CAST(substr(entry, 6, 2) AS INTEGER))) AS avg_holding_months
      FROM (SELECT DISTINCT fund, company_name, entry, "exit" FROM h
            WHERE listing = 'divested' AND entry IS NOT NULL AND "exit" IS NOT NULL) GROUP BY fund),
f AS (SELECT fund, min(status) AS status FROM staged_funds
      WHERE crawl_date = (SELECT max(crawl_date) FROM staged_funds) GROUP BY fund)
SELECT c.fund, current_companies, divested_companies, avg_holding_months, f.status
FROM c LEFT JOIN m USING (fund) LEFT JOIN f ON c.fund = f.fund
