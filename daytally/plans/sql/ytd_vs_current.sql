WITH report AS (FROM monthly_report)
FROM {{year_comparison}}
