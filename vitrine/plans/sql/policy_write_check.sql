-- each write request allowed or denied, with the first reason that applies
WITH r AS (
  SELECT request_id, method, target_table,
         coalesce(list_contains(CASE WHEN json_valid(claims)
            AND json_type(json_extract(claims, '$.app_metadata.permissions')) = 'ARRAY'
       THEN from_json(json_extract(claims, '$.app_metadata.permissions'), '["VARCHAR"]') END, 'admin') OR list_contains(CASE WHEN json_valid(claims)
            AND json_type(json_extract(claims, '$.app_metadata.permissions')) = 'ARRAY'
       THEN from_json(json_extract(claims, '$.app_metadata.permissions'), '["VARCHAR"]') END, 'profile_cleaner'), false) AS reviewer,
         CASE WHEN body IS NULL THEN false WHEN json_valid(body) AND json_type(body) = 'OBJECT'
              THEN len(list_filter(json_keys(body), lambda k: k NOT IN ('status', 'notes'))) > 0 ELSE true END AS extra_keys
  FROM api_requests WHERE method <> 'GET')
SELECT request_id, reason = 'allowed' AS allowed, reason FROM (
  SELECT request_id,
         CASE WHEN NOT reviewer THEN 'no_role'
              WHEN method = 'DELETE' THEN 'delete'
              WHEN target_table <> 'profiles' THEN 'table'
              WHEN method = 'PATCH' AND extra_keys THEN 'columns'
              ELSE 'allowed' END AS reason
  FROM r)
