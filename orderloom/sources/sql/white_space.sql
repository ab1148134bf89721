-- One text with all of Unicode's white space: the separators, and the controls that break lines or tabulate.
SELECT string_agg(chr(code::INT), '') AS characters
FROM range(1, 12289) AS code_points(code)
WHERE regexp_matches(chr(code::INT), '[\p{Z}\t-\r\x85]')
