SELECT coalesce(sum(COLUMNS('leads|s_opened|s_approved')), 0)::BIGINT FROM $funnel_flags
