-- Each feed row's phone reduced to its digits.
SELECT row_pos, coalesce(phone, detailed_phone, phone_number) AS phone_in, regexp_replace(coalesce(phone, detailed_phone, phone_number), '[^\p{Nd}]', '', 'g') AS phone
FROM feed_records
