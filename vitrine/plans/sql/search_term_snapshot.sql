-- type-2 history of the seed: a version opens where a key first appears or its row changes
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
  FROM opened)
SELECT * FROM snapshot
