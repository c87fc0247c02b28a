-- profiles after the permitted reviewer edits, applied in request order
WITH r AS (
  SELECT *,
         CASE WHEN json_valid(claims)
                   AND json_type(json_extract(claims, '$.app_metadata.permissions')) = 'ARRAY'
              THEN from_json(json_extract(claims, '$.app_metadata.permissions'), '["VARCHAR"]') END AS roles,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_keys(body) ELSE [] END AS keys
  FROM api_requests
  WHERE method = 'PATCH' AND target_table = 'profiles' AND profile_id IS NOT NULL),
e AS (
  SELECT profile_id, requested_at, request_id,
         list_contains(keys, 'status') AS has_status, json_extract_string(body, '$.status') AS status,
         list_contains(keys, 'notes') AS has_notes, json_extract_string(body, '$.notes') AS notes
  FROM r
  WHERE coalesce(list_contains(roles, 'admin') OR list_contains(roles, 'profile_cleaner'), false)
    AND len(list_filter(keys, lambda k: k NOT IN ('status', 'notes'))) = 0
    AND (NOT list_contains(keys, 'status')
         OR coalesce(json_extract_string(body, '$.status')
                     IN ('active', 'pending_review', 'flagged_for_removal', 'removed'), false))),
s AS (SELECT profile_id, arg_max(status, (requested_at, request_id)) AS status
      FROM e WHERE has_status GROUP BY profile_id),
n AS (SELECT profile_id, arg_max(notes, (requested_at, request_id)) AS notes, bool_or(true) AS touched
      FROM e WHERE has_notes GROUP BY profile_id),
t AS (SELECT profile_id, max(requested_at) AS edited_at FROM e GROUP BY profile_id)
SELECT p.id, p.username, p.country,
       CASE WHEN s.profile_id IS NOT NULL THEN s.status ELSE p.status END AS status,
       CASE WHEN n.profile_id IS NOT NULL THEN n.notes ELSE p.notes END AS notes,
       p.created_at, coalesce(t.edited_at, p.updated_at) AS updated_at
FROM op_profiles p
LEFT JOIN s ON s.profile_id = p.id
LEFT JOIN n ON n.profile_id = p.id
LEFT JOIN t ON t.profile_id = p.id
