WITH r AS (SELECT DISTINCT round_id, company_name, raised_amount_usd FROM funding_rounds
           WHERE company_name IS NOT NULL
             AND company_name NOT IN (SELECT company_name FROM staged_holdings WHERE company_name IS NOT NULL))
SELECT company_name, count(*) AS rounds, CAST(sum(raised_amount_usd) AS DECIMAL(38,0)) AS raised_total
FROM r GROUP BY company_name
