SELECT round_id, company_name, announced_on, investment_type, investor_count, investor_names,
       raised_amount_usd, ingested_at, count(*) AS copies
FROM funding_rounds GROUP BY ALL
