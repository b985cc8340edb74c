-- uses: history_cohort
SELECT count(*) AS leads, count(*) FILTER (presales_open) AS presales_open,
       count(*) FILTER (booked) AS booked, count(*) FILTER (showed) AS showed,
       count(*) FILTER (converted) AS converted
FROM history_cohort
