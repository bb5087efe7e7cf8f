WITH r AS (SELECT DISTINCT round_id, company_name, announced_on, raised_amount_usd FROM funding_rounds
           WHERE company_name IS NOT NULL AND announced_on IS NOT NULL)
SELECT round_id, company_name, announced_on,
       CAST(sum(coalesce(raised_amount_usd, 0)) OVER (PARTITION BY company_name ORDER BY announced_on, round_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,0)) AS cumulative_raised
FROM r
