SELECT check_name, violations, violations = 0 AS passed
FROM (
    VALUES
    ('approvals_without_application', (SELECT count(*) FROM $approvals_without_application)),
    ('cards_without_account', (SELECT count(*) FROM $cards_without_account)),
    ('conversions_over_100', (SELECT count(*) FROM $conversions_over_100)),
    ('reconcile', (SELECT count(*) FROM $reconcile WHERE NOT ok)),
    ('stage_dates_out_of_order', (SELECT count(*) FROM $stage_dates_out_of_order))
) AS checks (check_name, violations)
