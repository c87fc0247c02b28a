-- searches whose result list is present but not an array, with its JSON type
WITH s AS (SELECT DISTINCT ON (id) * FROM search_raw),
v AS (SELECT id, json_extract(data, '$.organicResults') AS r FROM s)
SELECT id AS search_result_id,
       CASE json_type(r) WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object'
                         WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                         ELSE 'number' END AS json_type
FROM v WHERE r IS NOT NULL AND json_type(r) <> 'ARRAY'
