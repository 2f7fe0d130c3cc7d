SELECT * FROM $funnel_kpis_daily
WHERE campaign_id IN ('CMP101', 'CMP102', 'CMP103', 'CMP105')
  AND channel_id IN ('ch_web', 'ch_app')
  AND date_id BETWEEN '20241215' AND '20250131'
