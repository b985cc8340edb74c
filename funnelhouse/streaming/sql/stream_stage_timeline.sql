-- uses: stage_timeline
SELECT * FROM stage_timeline
