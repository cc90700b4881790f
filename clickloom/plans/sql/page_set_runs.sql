-- One row per stored run of page sets, through a named intermediate relation.
WITH run_rows AS (
  SELECT stored_at, profile_id, size(page_set) AS pages
  FROM prior_page_sets
)
SELECT stored_at,
       count(*)                   AS groups,
       count(DISTINCT profile_id) AS profiles,
       CAST(sum(pages) AS BIGINT) AS total_pages,
       count_if(pages = 0)        AS empty_sets
FROM run_rows
GROUP BY stored_at
