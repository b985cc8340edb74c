-- uses: page_records, sheet_lines, unreadable_pages, white_space
WITH files AS (
    SELECT DISTINCT seq, feed, file_name,
           CASE WHEN feed NOT IN ('charges', 'balance', 'search_ads', 'ad_campaigns',
                                  'outside_list', 'wide_report') THEN 'unknown_feed'
                WHEN feed IN ('outside_list', 'wide_report')
                 AND seq < max(seq) OVER (PARTITION BY feed, file_name) THEN 'replaced'
                WHEN body IS NULL OR seq IN (SELECT seq FROM unreadable_pages) THEN 'unreadable'
           END AS fault
    FROM landed_files
), entries AS (
    SELECT DISTINCT feed, seq, n,
           if(feed = 'search_ads',
              try_cast(record ->> '$.segments.date' AS DATE) || ' ' || (record ->> '$.campaign.id'),
              record ->> '$.id') AS record_key
    FROM page_records
    WHERE feed IN ('charges', 'balance', 'search_ads', 'ad_campaigns')
), judged AS (
    SELECT seq, record_key IS NULL AS is_rejected, false AS is_ragged,
           row_number() OVER (PARTITION BY feed, record_key ORDER BY seq DESC, n DESC) = 1 AS is_last
    FROM entries
    UNION ALL
    SELECT seq, trim(cells[1], spaces) = '', len(cells) <> 10, true
    FROM sheet_lines, white_space WHERE feed = 'outside_list'
    UNION ALL
    SELECT seq, false, len(line.cells) <> len(head.cells), true
    FROM sheet_lines head JOIN sheet_lines line USING (feed, seq)
    WHERE feed = 'wide_report' AND head.n = 1 AND line.n > 1
)
SELECT f.seq, feed, file_name, coalesce(fault, if(count(j.seq) = 0, 'empty', 'loaded')) AS status,
       count(j.seq) AS records, count(*) FILTER (NOT is_rejected AND is_last) AS accepted,
       count(*) FILTER (NOT is_rejected AND NOT is_last) AS superseded,
       count(*) FILTER (is_rejected) AS rejected, count(*) FILTER (is_ragged) AS ragged
FROM files f LEFT JOIN judged j ON j.seq = f.seq
GROUP BY f.seq, feed, file_name, fault
