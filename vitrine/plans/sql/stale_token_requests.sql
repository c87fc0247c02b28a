-- requests whose token roles disagree with the user's stored roles
WITH stored AS (
  SELECT id AS user_id,
         coalesce(list_contains(p, 'admin') OR list_contains(p, 'profile_cleaner'), false) AS stored_reviewer
  FROM (SELECT id, CASE WHEN json_type(json_extract(raw_app_meta_data, '$.permissions')) = 'ARRAY'
                        THEN from_json(json_extract(raw_app_meta_data, '$.permissions'), '["VARCHAR"]') END AS p
        FROM app_users)),
t AS (SELECT request_id, user_id, coalesce(list_contains(CASE WHEN json_valid(claims)
            AND json_type(json_extract(claims, '$.app_metadata.permissions')) = 'ARRAY'
       THEN from_json(json_extract(claims, '$.app_metadata.permissions'), '["VARCHAR"]') END, 'admin') OR list_contains(CASE WHEN json_valid(claims)
            AND json_type(json_extract(claims, '$.app_metadata.permissions')) = 'ARRAY'
       THEN from_json(json_extract(claims, '$.app_metadata.permissions'), '["VARCHAR"]') END, 'profile_cleaner'), false) AS token_reviewer FROM api_requests WHERE user_id IS NOT NULL)
SELECT t.request_id, t.user_id, t.token_reviewer, s.stored_reviewer
FROM t JOIN stored s USING (user_id) WHERE t.token_reviewer <> s.stored_reviewer
