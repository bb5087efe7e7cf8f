WITH r AS (SELECT DISTINCT round_id, investor_names FROM funding_rounds),
p AS (SELECT round_id, unnest(list_transform(string_split(investor_names, ','),
                                             lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS investor FROM r),
i AS (SELECT DISTINCT round_id, investor FROM p WHERE investor <> ''),
c AS (SELECT investor, count(*) AS rounds FROM i GROUP BY investor)
SELECT CAST(row_number() OVER (ORDER BY rounds DESC, investor) AS INTEGER) AS rank, investor, rounds
FROM c ORDER BY rounds DESC, investor LIMIT 100
