-- profiles by the month a landed search first found them, with a running total
WITH s AS (SELECT DISTINCT ON (id) * FROM search_raw),
arr AS (SELECT id, search_term_id, country_code, loaded_at,
               json_extract(data, '$.organicResults') AS r FROM s),
el AS (SELECT id, search_term_id, country_code, loaded_at,
              unnest(from_json(r, '["json"]')) AS e
       FROM arr WHERE json_type(r) = 'ARRAY'),
organic AS (
  SELECT id AS search_result_id, search_term_id, country_code,
         json_extract_string(e, '$.url') AS url,
         json_extract_string(e, '$.title') AS title,
         json_extract_string(e, '$.description') AS description, loaded_at
  FROM el
  WHERE json_type(e) = 'OBJECT' AND contains(json_extract_string(e, '$.url'), 'picshelf.example')
)
, u AS (
  SELECT parts[4] AS username, loaded_at FROM (
    SELECT string_split(rtrim(split_part(url, '?', 1), '/'), '/') AS parts, loaded_at FROM organic)
  WHERE len(parts) >= 4 AND parts[4] NOT IN ('p', 'reel', 'tv', 'explore', 'stories', 'directory')),
firsts AS (SELECT username, min(loaded_at) AS first_seen FROM u GROUP BY username),
m AS (SELECT strftime(timezone('UTC', first_seen), '%Y-%m') AS month, count(*) AS new_profiles FROM firsts GROUP BY 1)
SELECT month, new_profiles,
       CASE WHEN month IS NULL THEN new_profiles
            ELSE sum(new_profiles) FILTER (WHERE month IS NOT NULL)
                 OVER (ORDER BY month NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END
         AS cumulative
FROM m
