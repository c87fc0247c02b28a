-- every organic result pointing at the profile host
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
SELECT * FROM organic
