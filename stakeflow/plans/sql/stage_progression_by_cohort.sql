WITH s AS (SELECT company_name, announced_on AS day,
                  list_position(['seed', 'series_a', 'series_b', 'series_c', 'series_d'],
                                replace(lower(trim(investment_type)), ' ', '_')) AS stage
           FROM funding_rounds WHERE company_name IS NOT NULL AND announced_on IS NOT NULL),
e AS (SELECT company_name, stage, min(day) AS entered FROM s WHERE stage BETWEEN 1 AND 4 GROUP BY ALL),
n AS (SELECT e.*, (SELECT min(s.day) FROM s WHERE s.company_name = e.company_name AND s.stage = e.stage + 1
                   AND s.day >= e.entered) - entered AS days FROM e)
SELECT ['seed', 'series_a', 'series_b', 'series_c'][stage] AS stage, year(entered) AS year,
       count(*) AS companies, count(days) AS progressed, quantile_disc(days, 0.5) AS median_days
FROM n GROUP BY n.stage, year(entered)
