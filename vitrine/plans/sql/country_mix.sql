-- served profiles per chosen country
WITH r AS (SELECT DISTINCT ON (id) * FROM profile_raw),
t AS (
  SELECT id AS raw_profile_id, profile_id, loaded_at AS created_at,
         json_extract_string(data, '$.id') AS account_id,
         json_extract_string(data, '$.url') AS url,
         json_extract_string(data, '$.fbid') AS fbid,
         json_extract_string(data, '$.private') AS b_private,
         json_extract_string(data, '$.fullName') AS full_name,
         json_extract_string(data, '$.inputUrl') AS input_url,
         json_extract_string(data, '$.username') AS username,
         json_extract_string(data, '$.verified') AS b_verified,
         json_extract_string(data, '$.biography') AS biography,
         json_extract_string(data, '$.hasChannel') AS b_channel,
         json_extract_string(data, '$.postsCount') AS i_posts,
         json_extract_string(data, '$.externalUrl') AS external_url,
         json_extract_string(data, '$.followsCount') AS i_follows,
         json_extract_string(data, '$.profilePicUrl') AS profile_pic_url,
         json_extract_string(data, '$.followersCount') AS i_followers,
         json_extract_string(data, '$.igtvVideoCount') AS i_igtv,
         json_extract_string(data, '$.joinedRecently') AS b_joined,
         json_extract_string(data, '$.profilePicUrlHD') AS profile_pic_url_hd,
         json_extract_string(data, '$.isBusinessAccount') AS b_business,
         json_extract_string(data, '$.externalUrlShimmed') AS external_url_shimmed,
         json_extract_string(data, '$.highlightReelCount') AS i_reels,
         json_extract_string(data, '$.businessCategoryName') AS business_category_name
  FROM r),
c AS (
  SELECT *,
    CASE WHEN lower(b_private) IN ('true','t','yes','y','on','1') THEN true
         WHEN lower(b_private) IN ('false','f','no','n','off','0') THEN false END AS is_private,
    CASE WHEN lower(b_verified) IN ('true','t','yes','y','on','1') THEN true
         WHEN lower(b_verified) IN ('false','f','no','n','off','0') THEN false END AS is_verified,
    CASE WHEN lower(b_channel) IN ('true','t','yes','y','on','1') THEN true
         WHEN lower(b_channel) IN ('false','f','no','n','off','0') THEN false END AS has_channel,
    CASE WHEN lower(b_joined) IN ('true','t','yes','y','on','1') THEN true
         WHEN lower(b_joined) IN ('false','f','no','n','off','0') THEN false END AS joined_recently,
    CASE WHEN lower(b_business) IN ('true','t','yes','y','on','1') THEN true
         WHEN lower(b_business) IN ('false','f','no','n','off','0') THEN false END AS is_business_account,
    CASE WHEN regexp_full_match(i_posts, '[+-]?[0-9]+') THEN TRY_CAST(i_posts AS INTEGER) END AS posts_count,
    CASE WHEN regexp_full_match(i_follows, '[+-]?[0-9]+') THEN TRY_CAST(i_follows AS INTEGER) END AS follows_count,
    CASE WHEN regexp_full_match(i_followers, '[+-]?[0-9]+') THEN TRY_CAST(i_followers AS INTEGER) END AS followers_count,
    CASE WHEN regexp_full_match(i_igtv, '[+-]?[0-9]+') THEN TRY_CAST(i_igtv AS INTEGER) END AS igtv_video_count,
    CASE WHEN regexp_full_match(i_reels, '[+-]?[0-9]+') THEN TRY_CAST(i_reels AS INTEGER) END AS highlight_reel_count
  FROM t),
history AS (
  SELECT md5(profile_id || '-' || coalesce(
           strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S')
           || CASE WHEN microsecond(created_at) % 1000000 = 0 THEN ''
                   ELSE '.' || rtrim(lpad(CAST(microsecond(created_at) % 1000000 AS VARCHAR), 6, '0'), '0') END
           || '+00', '_dbt_utils_surrogate_key_null_')) AS id,
         profile_id, raw_profile_id, account_id, url, fbid, is_private, full_name, input_url, username,
         is_verified, biography, has_channel, posts_count, external_url, follows_count, profile_pic_url,
         followers_count, igtv_video_count, joined_recently, profile_pic_url_hd, is_business_account,
         external_url_shimmed, highlight_reel_count, business_category_name, created_at
  FROM c
  WHERE NOT ((b_private IS NOT NULL AND is_private IS NULL) OR (b_verified IS NOT NULL AND is_verified IS NULL)
          OR (b_channel IS NOT NULL AND has_channel IS NULL) OR (b_joined IS NOT NULL AND joined_recently IS NULL)
          OR (b_business IS NOT NULL AND is_business_account IS NULL)
          OR (i_posts IS NOT NULL AND posts_count IS NULL) OR (i_follows IS NOT NULL AND follows_count IS NULL)
          OR (i_followers IS NOT NULL AND followers_count IS NULL) OR (i_igtv IS NOT NULL AND igtv_video_count IS NULL)
          OR (i_reels IS NOT NULL AND highlight_reel_count IS NULL))
), seed AS (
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
  WHERE len(parts) >= 4 AND parts[4] NOT IN ('p', 'reel', 'tv', 'explore', 'stories', 'directory')), terms AS (
  SELECT md5(d.username) AS profile_id, d.username,
         list_sort(list(DISTINCT o.search_term_en), 'ASC', 'NULLS LAST') AS search_terms,
         count(DISTINCT d.search_term_id) + max(CASE WHEN d.search_term_id IS NULL THEN 1 ELSE 0 END) AS terms
  FROM (SELECT DISTINCT username, search_term_id FROM disc) d
  LEFT JOIN (SELECT * FROM snapshot WHERE valid_to IS NULL) o ON o.search_term_id = d.search_term_id
  GROUP BY d.username),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY username
                                              ORDER BY created_at DESC NULLS FIRST, raw_profile_id DESC) AS rn
                 FROM history WHERE username IS NOT NULL) WHERE rn = 1),
country AS (
  SELECT username, country_code FROM (
    SELECT *, row_number() OVER (PARTITION BY username ORDER BY search_term_id DESC NULLS FIRST,
                                                                country_code DESC NULLS LAST) AS rn
    FROM disc) WHERE rn = 1),
served AS (
  SELECT t.profile_id, t.username, 'https://www.picshelf.example/' || t.username AS profile_url,
         l.full_name, l.biography, l.followers_count, l.posts_count, l.is_private, l.is_verified,
         l.external_url, l.created_at AS last_scraped_at, t.search_terms, c.country_code AS country
  FROM terms t LEFT JOIN latest l ON l.username = t.username LEFT JOIN country c ON c.username = t.username)
SELECT country, count(*) AS profiles, count(last_scraped_at) AS scraped,
       count(*) FILTER (WHERE is_private) AS private, count(*) FILTER (WHERE is_verified) AS verified,
       sum(followers_count)::BIGINT AS followers
FROM served GROUP BY country
