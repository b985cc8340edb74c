-- Every record of every readable JSON page.
SELECT feed, seq, unnest(records) AS record, generate_subscripts(records, 1) AS n
FROM (SELECT feed, seq, json_extract(if(json_valid(body), body, NULL), '$.data[*]') AS records
      FROM landed_files)
