-- One row with all Unicode white space, as the second argument of trim.
SELECT string_agg(chr(code::INT), '') AS spaces
FROM range(1, 12289) AS codes(code)
WHERE regexp_matches(chr(code::INT), '[\pZ\t-\r\x85]')
