SELECT month_date, habit_id, final_value, target_value, compliance_ratio, created_at
FROM {{closed_report}}
