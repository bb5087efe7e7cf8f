WITH r AS (SELECT DISTINCT round_id, company_name, announced_on FROM funding_rounds
           WHERE company_name IS NOT NULL AND announced_on IS NOT NULL)
SELECT round_id, company_name, announced_on,
       CAST(announced_on - lag(announced_on) OVER (PARTITION BY company_name ORDER BY announced_on, round_id)
            AS INTEGER) AS days_since_prev
FROM r
