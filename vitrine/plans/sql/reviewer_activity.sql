-- reads, writes, allowed writes and applied edits per API user
WITH r AS (
  SELECT *, coalesce(list_contains(CASE WHEN json_valid(claims)
            AND json_type(json_extract(claims, '$.app_metadata.permissions')) = 'ARRAY'
       THEN from_json(json_extract(claims, '$.app_metadata.permissions'), '["VARCHAR"]') END, 'admin') OR list_contains(CASE WHEN json_valid(claims)
            AND json_type(json_extract(claims, '$.app_metadata.permissions')) = 'ARRAY'
       THEN from_json(json_extract(claims, '$.app_metadata.permissions'), '["VARCHAR"]') END, 'profile_cleaner'), false) AS reviewer,
         CASE WHEN body IS NULL THEN false WHEN json_valid(body) AND json_type(body) = 'OBJECT'
              THEN len(list_filter(json_keys(body), lambda k: k NOT IN ('status', 'notes'))) > 0 ELSE true END AS extra_keys,
         list_contains(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_keys(body) ELSE [] END, 'status') AS has_status,
         json_extract_string(body, '$.status') AS status_value
  FROM api_requests),
w AS (
  SELECT *, method <> 'GET' AND reviewer AND method IN ('POST', 'PATCH') AND target_table = 'profiles'
              AND NOT (method = 'PATCH' AND extra_keys) AS allowed
  FROM r),
e AS (
  SELECT *, allowed AND method = 'PATCH' AND profile_id IS NOT NULL
              AND (NOT has_status OR coalesce(status_value IN ('active', 'pending_review',
                                                               'flagged_for_removal', 'removed'), false))
              AND profile_id IN (SELECT id FROM op_profiles) AS applied
  FROM w)
SELECT user_id, count(*) FILTER (WHERE method = 'GET') AS reads,
       count(*) FILTER (WHERE method <> 'GET') AS writes,
       count(*) FILTER (WHERE allowed) AS writes_allowed,
       count(*) FILTER (WHERE applied) AS edits_applied,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM e GROUP BY user_id
