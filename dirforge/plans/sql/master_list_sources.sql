-- Feed rows per master key (stripped name, normalized website) and source.
WITH keyed AS (
  SELECT trim(coalesce(name, clinic_name, title), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS name,
         CASE WHEN coalesce(website, website_link) IS NULL OR coalesce(website, website_link) = '#' THEN NULL
              ELSE trim(regexp_replace(lower(coalesce(website, website_link)), '^(https?://)?(www\.)?', ''), '/') END AS normalized_website,
         source
  FROM feed_records
  WHERE coalesce(name, clinic_name, title) IS NOT NULL
)
SELECT name, normalized_website, source, count(*) AS rows
FROM keyed
GROUP BY name, normalized_website, source
