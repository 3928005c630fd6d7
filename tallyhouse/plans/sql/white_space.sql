-- The characters that trimming removes: Unicode white space and the four ASCII separators.
SELECT string_agg(chr(code::INT), '') AS characters
FROM range(1, 12289) codes(code)
WHERE regexp_matches(chr(code::INT), '[\s\pZ\x0b\x1c-\x1f\x85]')
