SELECT DISTINCT 'ch_' || channel AS channel_id, channel FROM raw_marketing_events
