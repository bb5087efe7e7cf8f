WITH r AS (SELECT DISTINCT round_id, year(announced_on) AS y, investor_names FROM funding_rounds
           WHERE year(announced_on) IN (2025, 2026)),
p AS (SELECT round_id, y, unnest(list_transform(string_split(investor_names, ','),
                                                lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS investor FROM r),
i AS (SELECT DISTINCT round_id, y, investor FROM p WHERE investor <> ''),
c AS (SELECT a.investor AS investor_a, b.investor AS investor_b,
             count(*) FILTER (a.y = 2025) AS rounds_first, count(*) FILTER (a.y = 2026) AS rounds_second
      FROM i a JOIN i b ON a.round_id = b.round_id AND a.investor < b.investor GROUP BY ALL)
SELECT row_number() OVER (ORDER BY rounds_second - rounds_first DESC, investor_a, investor_b) AS rank, *,
       rounds_second - rounds_first AS growth
FROM c WHERE rounds_second > rounds_first ORDER BY rank LIMIT 100
