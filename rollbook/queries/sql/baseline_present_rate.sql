SELECT *, present_count / nullif(status_count, 0) AS present_rate,
       CASE WHEN status_count = 0 THEN 0.68 ELSE least(greatest(present_count / status_count, 0.6), 0.85) END
           AS baseline_rate
FROM (
    SELECT count(attendancestatus) AS status_count, count(*) FILTER (status = 'Present') AS present_count
    FROM attendance_rows
)
