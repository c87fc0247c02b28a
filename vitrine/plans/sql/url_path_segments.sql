-- lower-cased non-empty path segments of every result URL that is a JSON string
WITH s AS (SELECT DISTINCT ON (id) * FROM search_raw),
arr AS (SELECT id, json_extract(data, '$.organicResults') AS r FROM s),
el AS (SELECT id, unnest(from_json(r, '["json"]')) AS e,
              unnest(range(CAST(json_array_length(r) AS BIGINT))) AS position
       FROM arr WHERE json_type(r) = 'ARRAY'),
u AS (SELECT id, position, json_extract_string(e, '$.url') AS url FROM el
      WHERE json_type(e) = 'OBJECT' AND json_type(json_extract(e, '$.url')) = 'VARCHAR'),
p AS (SELECT *, regexp_replace(regexp_extract(rtrim(split_part(url, '?', 1), '/'),
                                              '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/#]*)?([^#]*)', 1),
                               ';[^/]*$', '') AS path FROM u)
SELECT id AS search_result_id, CAST(position AS INTEGER) AS position, url,
       list_transform(list_filter(string_split(path, '/'), lambda x: x <> ''), lambda x: lower(x)) AS segments
FROM p
