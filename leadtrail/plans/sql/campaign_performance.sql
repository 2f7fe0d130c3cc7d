SELECT campaign_id, source, report.* EXCLUDE ("level", campaign_id, channel_id),
       row_number() OVER (ORDER BY accounts_opened DESC, campaign_id) AS "position"
FROM $dashboard_refresh AS report JOIN $dim_campaign USING (campaign_id)
WHERE "level" = 'campaign'
