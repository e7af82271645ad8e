-- uses: valued_archive
WITH summed AS (
    SELECT *, sum(amount_usd) OVER (PARTITION BY campaign_id ORDER BY received_at, record_id)
                  AS raised_usd
    FROM valued_archive
), goals AS (
    SELECT campaign_id, goal_usd, unnest([25, 50, 75, 100]) AS milestone
    FROM campaigns
    WHERE goal_usd > 0 AND isfinite(goal_usd)
)
SELECT campaign_id, milestone, record_id, received_at, raised_usd
FROM summed JOIN goals USING (campaign_id)
WHERE raised_usd >= goal_usd * milestone / 100
QUALIFY row_number() OVER (PARTITION BY campaign_id, milestone ORDER BY received_at, record_id) = 1
