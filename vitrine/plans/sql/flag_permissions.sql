-- reviewer flags from stored permissions
WITH p AS (
  SELECT id, CASE WHEN json_type(json_extract(raw_app_meta_data, '$.permissions')) = 'ARRAY'
                  THEN from_json(json_extract(raw_app_meta_data, '$.permissions'), '["VARCHAR"]')
             END AS perms
  FROM app_users)
SELECT id, coalesce(list_contains(perms, 'admin'), false) AS is_admin,
       coalesce(list_contains(perms, 'profile_cleaner'), false) AS is_cleaner,
       coalesce(list_contains(perms, 'admin') OR list_contains(perms, 'profile_cleaner'), false)
         AS is_reviewer
FROM p
