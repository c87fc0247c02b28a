-- distinct usernames and countries per discovered term, with its current text
WITH seed AS (
  SELECT seed_version, category, search_term, search_term_en, country,
         md5(coalesce(search_term, '_dbt_utils_surrogate_key_null_') || '-'
             || coalesce(country, '_dbt_utils_surrogate_key_null_')) AS search_term_id
  FROM term_seed_versions
  QUALIFY row_number() OVER (PARTITION BY seed_version, search_term_id ORDER BY category NULLS LAST, search_term NULLS LAST,
                             search_term_en NULLS LAST, country NULLS LAST) = 1),
runs AS (SELECT seed_version, snapshot_at AS now FROM term_seed_versions GROUP BY seed_version, snapshot_at
         QUALIFY row_number() OVER (PARTITION BY seed_version ORDER BY count(*) DESC, snapshot_at) = 1),
steps AS (
  SELECT s.*, runs.now,
         lag((category, search_term, search_term_en, country))
           OVER (PARTITION BY search_term_id ORDER BY s.seed_version) AS prev
  FROM seed s JOIN runs USING (seed_version)),
opened AS (
  SELECT * FROM steps
  WHERE prev IS NULL OR prev IS DISTINCT FROM (category, search_term, search_term_en, country)),
snapshot AS (
  SELECT category, search_term, search_term_en, country, search_term_id,
         md5(search_term_id || '-' || strftime(timezone('UTC', now), '%Y-%m-%d %H:%M:%S') || '+00') AS version_id,
         now AS updated_at, now AS valid_from,
         lead(now) OVER (PARTITION BY search_term_id ORDER BY seed_version) AS valid_to
  FROM opened), s AS (SELECT DISTINCT ON (id) * FROM search_raw),
arr AS (SELECT id, search_term_id, country_code, loaded_at,
               json_extract(data, '$.organicResults') AS r FROM s),
el AS (SELECT id, search_term_id, country_code, loaded_at, unnest(from_json(r, '["json"]')) AS e
       FROM arr WHERE json_type(r) = 'ARRAY'),
organic AS (
  SELECT id AS search_result_id, search_term_id, country_code,
         json_extract_string(e, '$.url') AS url, loaded_at
  FROM el WHERE json_type(e) = 'OBJECT' AND contains(json_extract_string(e, '$.url'), 'picshelf.example')),
pieces AS (SELECT string_split(rtrim(split_part(url, '?', 1), '/'), '/') AS parts,
                  search_term_id, country_code FROM organic),
disc AS (
  SELECT DISTINCT parts[4] AS username, search_term_id, country_code FROM pieces
  WHERE len(parts) >= 4 AND parts[4] NOT IN ('p', 'reel', 'tv', 'explore', 'stories', 'directory'))
SELECT d.search_term_id, count(DISTINCT d.username) AS usernames,
       count(DISTINCT d.country_code) AS countries, o.search_term_en, o.category
FROM disc d LEFT JOIN (SELECT * FROM snapshot WHERE valid_to IS NULL) o USING (search_term_id)
GROUP BY d.search_term_id, o.search_term_en, o.category
