-- distinct (run, keyword, username) by the path-parsing rule over paired search responses
WITH k AS (SELECT *, row_number() OVER (ORDER BY id) - 1 AS pos FROM keyword_table),
r AS (SELECT DISTINCT ON (run_id, ordinal) * FROM landed_responses WHERE kind = 'search'),
pairs AS (SELECT r.run_id, k.id AS keyword_id, r.body FROM r JOIN k ON k.pos = r.ordinal
          WHERE k.id IS NOT NULL AND k.id <> 0),
payloads AS (SELECT run_id, keyword_id, unnest(from_json(body, '["json"]')) AS p FROM pairs
             WHERE json_type(body) = 'ARRAY'),
results AS (SELECT run_id, keyword_id, unnest(from_json(json_extract(p, '$.organicResults'), '["json"]')) AS e
            FROM payloads WHERE json_type(json_extract(p, '$.organicResults')) = 'ARRAY'),
urls AS (SELECT run_id, keyword_id, json_extract_string(e, '$.url') AS url FROM results
         WHERE json_type(e) = 'OBJECT' AND json_type(json_extract(e, '$.url')) = 'VARCHAR'
           AND contains(json_extract_string(e, '$.url'), 'picshelf.example')),
x AS (SELECT run_id, keyword_id,
             list_transform(list_filter(string_split(regexp_replace(regexp_extract(rtrim(split_part(url, '?', 1), '/'), '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/#]*)?([^#]*)', 1), ';[^/]*$', ''), '/'), lambda x: x <> ''), lambda x: lower(x)) AS segs
      FROM urls)
SELECT DISTINCT run_id, keyword_id,
       CASE WHEN len(segs) = 1 THEN segs[1] ELSE segs[1] END AS username
FROM x
WHERE segs[1] NOT IN ('p', 'reel', 'tv', 'explore', 'stories', 'directory')
  AND (len(segs) = 1 OR (len(segs) >= 2 AND segs[2] IN ('p', 'reel')))
