-- rows each GET request may see: the whole target for reviewers, none otherwise
WITH sizes AS (
  SELECT 'profiles' AS t, count(*) AS n FROM op_profiles
  UNION ALL SELECT 'profiles_with_latest_details', count(*) FROM op_profiles
  UNION ALL SELECT 'keywords', count(*) FROM keyword_table
  UNION ALL SELECT 'profile_keywords', count(*) FROM profile_keyword_links
  UNION ALL SELECT 'profile_details', count(*) FROM op_profile_details)
SELECT r.request_id, r.target_table,
       CASE WHEN coalesce(list_contains(CASE WHEN json_valid(claims)
            AND json_type(json_extract(claims, '$.app_metadata.permissions')) = 'ARRAY'
       THEN from_json(json_extract(claims, '$.app_metadata.permissions'), '["VARCHAR"]') END, 'admin') OR list_contains(CASE WHEN json_valid(claims)
            AND json_type(json_extract(claims, '$.app_metadata.permissions')) = 'ARRAY'
       THEN from_json(json_extract(claims, '$.app_metadata.permissions'), '["VARCHAR"]') END, 'profile_cleaner'), false) THEN coalesce(s.n, 0) ELSE 0 END AS visible_rows
FROM api_requests r LEFT JOIN sizes s ON s.t = r.target_table
WHERE r.method = 'GET'
