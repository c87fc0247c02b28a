-- which searches of a term found usernames first, and how many came after the last such search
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
f AS (SELECT search_result_id, string_split(rtrim(split_part(url, '?', 1), '/'), '/') AS parts FROM organic),
o AS (SELECT id, search_term_id, loaded_at, row_number() OVER (ORDER BY loaded_at NULLS LAST, id) AS n FROM s),
u AS (SELECT parts[4] AS username, min(n) AS n FROM f JOIN o ON o.id = search_result_id
      WHERE len(parts) >= 4 AND parts[4] NOT IN ('p', 'reel', 'tv', 'explore', 'stories', 'directory') GROUP BY 1),
c AS (SELECT n, count(*) AS finds FROM u GROUP BY 1),
t AS (SELECT o.*, finds, max(CASE WHEN finds > 0 THEN o.n END) OVER (PARTITION BY search_term_id) AS last
      FROM o LEFT JOIN c USING (n))
SELECT search_term_id, count(*), coalesce(sum(finds), 0)::BIGINT,
       max(CASE WHEN n = last THEN loaded_at END), count(*) FILTER (last IS NULL OR n > last)
FROM t GROUP BY 1
