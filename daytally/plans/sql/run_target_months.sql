SELECT
    run_id, job_name,
    strftime(CASE job_name
        WHEN 'daily' THEN
            started_at AT TIME ZONE 'UTC' AT TIME ZONE 'America/Argentina/Buenos_Aires'
            - INTERVAL 6 HOUR
        WHEN 'monthly' THEN started_at - INTERVAL 5 DAY END, '%Y%m') AS target_month,
    target_month < strftime(started_at, '%Y%m') AS looks_back
FROM job_runs
