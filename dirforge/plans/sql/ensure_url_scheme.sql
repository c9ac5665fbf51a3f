-- Website links with an https scheme added where they lack one.
WITH s AS (
  SELECT source_url, website_link AS w, trim(website_link, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS s FROM provider_records
)
SELECT source_url, w AS website_in,
       CASE WHEN w IS NULL OR w = '' THEN w
            WHEN starts_with(s, 'http://') OR starts_with(s, 'https://') THEN s
            WHEN contains(s, '.') THEN 'https://' || s
            ELSE w END AS website_link
FROM s
