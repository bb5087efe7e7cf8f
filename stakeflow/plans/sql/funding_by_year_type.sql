WITH r AS (SELECT DISTINCT round_id, announced_on, investment_type, raised_amount_usd FROM funding_rounds)
SELECT CAST(year(announced_on) AS INTEGER) AS year, investment_type, count(*) AS rounds,
       count(raised_amount_usd) AS with_amount,
       CAST(sum(raised_amount_usd) AS DECIMAL(38,0)) AS raised_total
FROM r GROUP BY ALL
