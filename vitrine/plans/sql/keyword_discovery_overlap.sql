-- profiles found by both keywords of a pair
WITH l AS (SELECT DISTINCT profile_id, keyword_id FROM profile_keyword_links
           WHERE keyword_id IN (SELECT id FROM keyword_table)),
n AS (SELECT keyword_id, count(*) AS profiles FROM l GROUP BY 1),
p AS (SELECT a.keyword_id AS keyword_a, b.keyword_id AS keyword_b, count(*) AS shared
      FROM l a JOIN l b ON a.profile_id = b.profile_id AND a.keyword_id < b.keyword_id GROUP BY 1, 2)
SELECT keyword_a, keyword_b, shared, na.profiles, nb.profiles
FROM p JOIN n na ON na.keyword_id = keyword_a JOIN n nb ON nb.keyword_id = keyword_b
