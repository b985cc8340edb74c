-- uses: credited_enrolments
SELECT office, owner_id, count(*) AS conversions FROM credited_enrolments GROUP BY ALL
