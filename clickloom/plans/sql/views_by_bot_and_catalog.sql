-- Page views by reviewed bot verdict and by whether the viewed url is in
-- the site catalog.  Every page-view row counts, repeats included.
WITH views AS (
  SELECT profile_id, get_json_object(properties, '$.pageUrl') AS pageUrl
  FROM raw_events
  WHERE name = 'pageview'
),
catalog AS (
  SELECT DISTINCT page_url FROM site_pages
)
SELECT l.is_bot,
       c.page_url IS NOT NULL AS in_catalog,
       count(*)               AS views
FROM views v
LEFT JOIN profile_labels l ON v.profile_id = l.profile_id
LEFT JOIN catalog c        ON v.pageUrl = c.page_url
GROUP BY l.is_bot, c.page_url IS NOT NULL
