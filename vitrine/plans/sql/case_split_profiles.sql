-- catalogue usernames equal apart from letter case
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
),
pieces AS (SELECT string_split(rtrim(split_part(url, '?', 1), '/'), '/') AS parts,
                  search_term_id, country_code FROM organic),
disc AS (
  SELECT DISTINCT parts[4] AS username, search_term_id, country_code FROM pieces
  WHERE len(parts) >= 4 AND parts[4] NOT IN ('p', 'reel', 'tv', 'explore', 'stories', 'directory')
)
SELECT lower(username) AS folded, list_sort(list(username)) AS usernames, count(*) AS profiles
FROM (SELECT DISTINCT username FROM disc) GROUP BY lower(username) HAVING count(*) >= 2
