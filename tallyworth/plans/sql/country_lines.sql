-- Each line with its country in capitals. Unicode spells the capital of ß as SS, which upper() here does not.
SELECT * REPLACE (upper(replace(trim(country, ' '), 'ß', 'ss')) AS country) FROM {valued_lines}
