-- profiles grouped by the host of their latest external link
WITH latest AS (
  SELECT DISTINCT ON (d.profile_id) d.profile_id, d.external_url, p.username
  FROM op_profile_details d JOIN op_profiles p ON p.id = d.profile_id
  ORDER BY d.profile_id, d.created_at DESC, d.id DESC)
SELECT CASE WHEN strpos(external_url, '://') > 0
            THEN nullif(lower(regexp_extract(external_url, '://([^/?#:]*)', 1)), '') END AS host,
       count(*) AS profiles, min(username) AS sample
FROM latest WHERE external_url IS NOT NULL GROUP BY 1
