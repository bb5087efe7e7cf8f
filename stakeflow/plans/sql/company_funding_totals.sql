WITH r AS (SELECT DISTINCT round_id, company_name, announced_on, raised_amount_usd FROM funding_rounds)
SELECT company_name, count(*) AS rounds,
       CAST(sum(raised_amount_usd) AS DECIMAL(38,0)) AS raised_total,
       min(announced_on) AS first_announced, max(announced_on) AS last_announced
FROM r GROUP BY company_name
