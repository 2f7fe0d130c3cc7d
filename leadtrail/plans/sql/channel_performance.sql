SELECT channel_id, channel, report.* EXCLUDE ("level", campaign_id, channel_id),
       row_number() OVER (ORDER BY lead_to_account_rate DESC, channel_id) AS "position"
FROM $dashboard_refresh AS report JOIN $dim_channel USING (channel_id)
WHERE "level" = 'channel'
