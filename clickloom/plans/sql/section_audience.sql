-- Page views per catalog section, current plan and reviewed bot verdict, with
-- the viewers that earlier runs stored and those published to the key-value
-- store.  Views of urls outside the catalog fall under a NULL section.
WITH views AS (
  SELECT event_id, profile_id, get_json_object(properties, '$.pageUrl') AS pageUrl
  FROM raw_events
  WHERE name = 'pageview'
),
current_plan AS (
  SELECT profile_id, max_by(plan, struct(updated_at, update_id)) AS plan
  FROM profile_updates
  GROUP BY profile_id
),
sections AS (
  SELECT DISTINCT page_url, section FROM site_pages
),
stored AS (
  SELECT DISTINCT profile_id FROM prior_page_sets WHERE size(page_set) > 0
),
published AS (
  SELECT DISTINCT regexp_extract(store_key, '^pageview:(.*)_[^_]*$', 1) AS profile_id
  FROM kv_records
  WHERE startswith(store_key, 'pageview:')
)
SELECT s.section, p.plan, l.is_bot,
       count(DISTINCT v.event_id)    AS views,
       count(DISTINCT v.profile_id)  AS profiles,
       count(DISTINCT st.profile_id) AS stored_profiles,
       count(DISTINCT k.profile_id)  AS published_profiles
FROM views v
LEFT JOIN sections s       ON v.pageUrl = s.page_url
LEFT JOIN current_plan p   ON v.profile_id = p.profile_id
LEFT JOIN profile_labels l ON v.profile_id = l.profile_id
LEFT JOIN stored st        ON v.profile_id = st.profile_id
LEFT JOIN published k      ON v.profile_id = k.profile_id
GROUP BY s.section, p.plan, l.is_bot
