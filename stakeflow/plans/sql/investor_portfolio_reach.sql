WITH names AS (SELECT DISTINCT company_name FROM staged_holdings
               WHERE crawl_date = (SELECT max(crawl_date) FROM staged_holdings) AND company_name IS NOT NULL),
r AS (SELECT DISTINCT round_id, company_name, investor_names FROM funding_rounds
      WHERE company_name IN (SELECT company_name FROM names)),
p AS (SELECT round_id, company_name, unnest(list_transform(string_split(investor_names, ','),
                                             lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS investor FROM r),
i AS (SELECT DISTINCT round_id, company_name, investor FROM p WHERE investor <> '')
SELECT investor, count(DISTINCT company_name) AS companies, count(*) AS rounds FROM i GROUP BY investor
