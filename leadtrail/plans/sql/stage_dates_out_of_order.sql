WITH stages AS (
    UNPIVOT (
        SELECT customer_id, created_date AS created, event_date AS "lead",
               dates.* EXCLUDE (customer_id)
        FROM raw_customers
        LEFT JOIN $first_lead_events USING (customer_id)
        LEFT JOIN $stage_dates AS dates USING (customer_id)
    ) ON COLUMNS(* EXCLUDE (customer_id)) INTO NAME stage VALUE reached
)
SELECT DISTINCT customer_id, earlier.stage AS earlier_stage, later.stage AS later_stage,
       strftime(earlier.reached, '%Y%m%d') AS earlier_date_id,
       strftime(later.reached, '%Y%m%d') AS later_date_id
FROM stages AS earlier JOIN stages AS later USING (customer_id)
WHERE earlier.reached > later.reached AND earlier.stage || ' < ' || later.stage IN (
    'created < lead', 'created < account_opened', 'lead < account_opened',
    'account_opened < card_opened', 'account_opened < loan_applied',
    'account_opened < mortgage_applied', 'loan_applied < loan_approved',
    'mortgage_applied < mortgage_approved'
)
