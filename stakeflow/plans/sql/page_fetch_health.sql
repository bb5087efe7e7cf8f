WITH k AS (SELECT *, split_part(url, '?', 1) AS base FROM listing_pages),
l AS (SELECT url, arg_max(http_status, (fetched_at, page_id)) AS latest_status,
             max(fetched_at) AS latest_fetched_at, count(*) AS fetches,
             count(*) FILTER (WHERE http_status <> 200) AS failed, any_value(base) AS base
      FROM k GROUP BY url)
SELECT url,
       CASE base WHEN 'https://www.harborline-partners.test/investments/current-portfolio/' THEN 'current'
                 WHEN 'https://www.harborline-partners.test/investments/divestments/' THEN 'divested'
                 WHEN 'https://www.harborline-partners.test/about/funds/active-funds/' THEN 'active_funds'
                 WHEN 'https://www.harborline-partners.test/about/funds/realized-funds/' THEN 'realized_funds' END AS kind,
       fetches, failed, latest_status, latest_fetched_at
FROM l
