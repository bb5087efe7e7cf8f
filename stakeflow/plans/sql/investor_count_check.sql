WITH r AS (SELECT DISTINCT round_id, investor_count, investor_names FROM funding_rounds
           WHERE investor_names IS NOT NULL),
t AS (
  SELECT round_id, investor_count,
         CASE WHEN regexp_full_match(regexp_replace(investor_count, '^\s+|\s+$', '', 'g'), '[0-9]+')
              THEN TRY_CAST(regexp_replace(investor_count, '^\s+|\s+$', '', 'g') AS INTEGER) END AS stated,
         CAST(len(list_filter(list_transform(string_split(investor_names, ','),
                                             lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                              lambda x: x <> '')) AS INTEGER) AS listed
  FROM r)
SELECT round_id, investor_count, stated, listed FROM t WHERE stated IS NULL OR stated <> listed
