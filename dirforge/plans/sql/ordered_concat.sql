-- Candidates of each multi-valued field of a record joined in order.
WITH c AS (
  SELECT DISTINCT record_id, field, pos, value FROM field_candidates
  WHERE field IN ('specialties', 'therapy_types', 'address', 'social_links', 'self_description')
), j AS (
  SELECT record_id, field,
         list_filter(list_transform(
           list_sort(list({'pos': pos, 'v': value}) FILTER (WHERE value IS NOT NULL)),
           lambda p: CASE WHEN field = 'social_links' THEN p.v ELSE trim(p.v, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END),
           lambda x: x <> '') AS kept
  FROM c GROUP BY record_id, field
)
SELECT record_id, field,
       CASE WHEN len(kept) = 0 THEN NULL
            WHEN field = 'self_description' THEN array_to_string(kept, ' ')
            ELSE array_to_string(kept, ', ') END AS value
FROM j
