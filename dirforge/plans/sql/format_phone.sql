-- Provider phones formatted as (AAA) BBB-CCCC from their last ten digits.
WITH d AS (
  SELECT source_url, phone, regexp_replace(phone, '[^\p{Nd}]', '', 'g') AS digits FROM provider_records
)
SELECT source_url, phone AS phone_in,
       CASE WHEN phone IS NULL OR phone = '' THEN phone
            WHEN length(digits) >= 10 THEN
              '(' || substr(right(digits, 10), 1, 3) || ') ' || substr(right(digits, 10), 4, 3)
              || '-' || substr(right(digits, 10), 7, 4)
            ELSE digits END AS phone
FROM d
