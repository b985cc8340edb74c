-- The cells of every line of every current CSV file.
-- uses: white_space
WITH files AS (
    SELECT feed, file_name, seq,
           [text FOR text IN regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+')
            IF trim(text, spaces) <> ''] AS lines
    FROM landed_files, white_space
    WHERE feed IN ('outside_list', 'wide_report')
    QUALIFY row_number() OVER (PARTITION BY feed, file_name ORDER BY seq DESC) = 1
)
SELECT feed, file_name, seq, n,
       [if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS cells
FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS n FROM files)
