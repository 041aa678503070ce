WITH report AS {{closed_report}}
FROM {{year_comparison}}
