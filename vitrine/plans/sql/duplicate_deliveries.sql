-- delivery keys landed more than once, and whether the copies are identical
SELECT 'search_raw' AS table_name, CAST(id AS VARCHAR) AS delivery_key, count(*) AS copies,
       count(DISTINCT (search_term_id, country_code, data, loaded_at)) = 1 AS identical
FROM search_raw GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'profile_raw', CAST(id AS VARCHAR), count(*),
       count(DISTINCT (profile_id, data, loaded_at)) = 1
FROM profile_raw GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'landed_responses', run_id || ':' || ordinal, count(*),
       count(DISTINCT (kind, body, loaded_at)) = 1
FROM landed_responses GROUP BY run_id, ordinal HAVING count(*) > 1
