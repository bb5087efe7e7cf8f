SELECT CAST(ingested_at AS DATE) AS day, count(*) AS rows, count(DISTINCT round_id) AS new_rounds,
       count(*) - count(DISTINCT round_id) AS redeliveries,
       count(*) FILTER (WHERE announced_on IS NOT NULL
                        AND ingested_at > CAST(announced_on AS TIMESTAMP) + INTERVAL 30 DAY) AS late_rows
FROM funding_rounds GROUP BY 1
