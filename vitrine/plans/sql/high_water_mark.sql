-- high-water mark of the typed history and the rows a rerun would add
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
)
SELECT max(created_at) AS mark, count(*) AS rows, count(*) - count(created_at) AS null_times,
       count(*) FILTER (WHERE created_at > (SELECT max(created_at) FROM history)) AS pending
FROM history
