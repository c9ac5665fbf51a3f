-- Rows loaded per source and in total, and rows left in the master list.
WITH master AS (
WITH named AS (
  SELECT source_rank, row_pos, trim(coalesce(name, clinic_name, title), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS name,
         coalesce(address, detailed_address) AS address, city, country,
         regexp_replace(coalesce(phone, detailed_phone, phone_number), '[^\p{Nd}]', '', 'g') AS phone, email, coalesce(website, website_link) AS website, source_url
  FROM feed_records
  WHERE coalesce(name, clinic_name, title) IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY name, CASE WHEN website IS NULL OR website = '#' THEN NULL ELSE trim(regexp_replace(lower(website), '^(https?://)?(www\.)?', ''), '/') END
           ORDER BY source_rank, row_pos) AS rn
  FROM named
)
SELECT name, address, city, country, phone, email, website, source_url
FROM ranked WHERE rn = 1

)
SELECT 'loaded' AS stage, source, count(*) AS n FROM feed_records GROUP BY ROLLUP (source)
UNION ALL
SELECT 'master' AS stage, CAST(NULL AS VARCHAR) AS source, count(*) AS n FROM master
