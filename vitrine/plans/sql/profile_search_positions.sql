-- results, best and average rank, first and last sighting per (username, search term)
WITH s AS (SELECT DISTINCT ON (id) * FROM search_raw),
arr AS (SELECT id, search_term_id, loaded_at, json_extract(data, '$.organicResults') AS r FROM s),
el AS (SELECT search_term_id, loaded_at, unnest(from_json(r, '["json"]')) AS e,
              unnest(range(CAST(json_array_length(r) AS BIGINT))) AS idx
       FROM arr WHERE json_type(r) = 'ARRAY'),
u AS (SELECT search_term_id, loaded_at,
             string_split(rtrim(split_part(json_extract_string(e, '$.url'), '?', 1), '/'), '/') AS parts,
             coalesce(CASE WHEN json_type(json_extract(e, '$.position')) IN ('BIGINT', 'UBIGINT')
                           THEN CAST(json_extract(e, '$.position') AS BIGINT) END, idx + 1) AS rank
      FROM el WHERE json_type(e) = 'OBJECT' AND contains(json_extract_string(e, '$.url'), 'picshelf.example'))
SELECT parts[4] AS username, search_term_id, count(*) AS results, min(rank) AS best_rank,
       avg(rank) AS avg_rank, min(loaded_at) AS first_seen, max(loaded_at) AS last_seen
FROM u
WHERE len(parts) >= 4 AND parts[4] NOT IN ('p', 'reel', 'tv', 'explore', 'stories', 'directory')
GROUP BY parts[4], search_term_id
