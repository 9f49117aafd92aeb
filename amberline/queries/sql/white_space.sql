-- The characters with the Unicode White_Space property, as one text.
SELECT string_agg(chr(code::INT), '')
FROM range(1, 12289) AS codes(code)
WHERE code BETWEEN 9 AND 13 OR code = 133 OR regexp_matches(chr(code::INT), '\p{Z}')
