WITH r AS (SELECT DISTINCT round_id, investor_names FROM funding_rounds),
p AS (SELECT round_id, unnest(list_transform(string_split(investor_names, ','),
                                             lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS investor FROM r),
i AS (SELECT DISTINCT round_id, investor FROM p WHERE investor <> '')
SELECT a.investor AS investor_a, b.investor AS investor_b, count(*) AS shared
FROM i a JOIN i b ON a.round_id = b.round_id AND a.investor < b.investor
GROUP BY ALL HAVING count(*) >= 5
