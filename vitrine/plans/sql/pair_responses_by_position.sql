-- each landed search response with the keyword at its stored position
WITH k AS (SELECT *, row_number() OVER (ORDER BY id) - 1 AS pos FROM keyword_table),
r AS (SELECT DISTINCT ON (run_id, ordinal) * FROM landed_responses WHERE kind = 'search')
SELECT r.run_id, r.ordinal, k.id AS keyword_id, k.search_term, k.country, k.category,
       k.keyword_en, r.body, r.loaded_at
FROM r JOIN k ON k.pos = r.ordinal
