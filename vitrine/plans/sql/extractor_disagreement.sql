-- result URLs on which the positional and the path-parsing username rules differ
WITH s AS (SELECT DISTINCT ON (id) * FROM search_raw),
arr AS (SELECT json_extract(data, '$.organicResults') AS r FROM s),
el AS (SELECT unnest(from_json(r, '["json"]')) AS e FROM arr WHERE json_type(r) = 'ARRAY'),
urls AS (SELECT DISTINCT json_extract_string(e, '$.url') AS url FROM el
         WHERE json_type(e) = 'OBJECT' AND contains(json_extract_string(e, '$.url'), 'picshelf.example')),
x AS (SELECT url, string_split(rtrim(split_part(url, '?', 1), '/'), '/') AS parts,
             list_transform(list_filter(string_split(regexp_replace(regexp_extract(rtrim(split_part(url, '?', 1), '/'), '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/#]*)?([^#]*)', 1), ';[^/]*$', ''), '/'), lambda x: x <> ''), lambda x: lower(x)) AS segs
      FROM urls),
y AS (SELECT url,
        CASE WHEN len(parts) >= 4 AND parts[4] NOT IN ('p', 'reel', 'tv', 'explore', 'stories', 'directory')
             THEN parts[4] END AS warehouse_username,
        CASE WHEN len(segs) = 1 AND segs[1] NOT IN ('p', 'reel', 'tv', 'explore', 'stories', 'directory') THEN segs[1]
             WHEN len(segs) >= 2 AND segs[1] NOT IN ('p', 'reel', 'tv', 'explore', 'stories', 'directory')
                  AND segs[2] IN ('p', 'reel') THEN segs[1] END AS operational_username
      FROM x)
SELECT url, warehouse_username, operational_username FROM y
WHERE warehouse_username IS DISTINCT FROM operational_username
