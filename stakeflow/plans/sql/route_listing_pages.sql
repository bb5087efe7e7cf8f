WITH k AS (SELECT page_id, url, http_status, fetched_at,
                  CASE split_part(url, '?', 1)
                    WHEN 'https://www.harborline-partners.test/investments/current-portfolio/' THEN 'current'
                    WHEN 'https://www.harborline-partners.test/investments/divestments/' THEN 'divested'
                    WHEN 'https://www.harborline-partners.test/about/funds/active-funds/' THEN 'active_funds' END AS kind
           FROM listing_pages),
b AS (SELECT url, arg_max(page_id, (fetched_at, page_id)) AS best FROM k WHERE http_status = 200 GROUP BY url)
SELECT page_id, k.url, kind, http_status, coalesce(page_id = best, false) AS selected
FROM k LEFT JOIN b ON k.url = b.url WHERE kind IS NOT NULL
