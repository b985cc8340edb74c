-- uses: current_deals, white_space
SELECT d.*, trim(split_part(coalesce(nullif(trim(source, spaces), ''), '(none)'), ' -- ', 1),
           spaces)
                AS deal_campaign
FROM current_deals d, white_space
