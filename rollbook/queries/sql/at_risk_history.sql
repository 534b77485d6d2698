WITH semesters AS (
    SELECT DISTINCT year || '-S' || semester AS period FROM student_performance_master
), standings AS (
    SELECT student_id, period, concat_ws('; ',
               CASE WHEN rounded_mean(average_score) < 60 THEN 'Low average score' END,
               CASE WHEN rounded_mean(attendance_percentage) < 65 THEN 'Low attendance' END,
               CASE WHEN count(*) FILTER (average_score < 40) >= 2 THEN 'Multiple failed courses' END) AS risk_reasons
    FROM student_performance_master JOIN semesters ON year || '-S' || semester <= period
    GROUP BY student_id, period
), turns AS (
    SELECT * FROM standings
    QUALIFY risk_reasons IS DISTINCT FROM lag(risk_reasons) OVER (PARTITION BY student_id ORDER BY period)
)
SELECT student_id, period AS from_period, lead(period) OVER later AS to_period, risk_reasons,
       CASE lead(risk_reasons) OVER later = '' WHEN true THEN 'recovered' WHEN false THEN 'changed' ELSE 'open' END
           AS outcome
FROM turns
WINDOW later AS (PARTITION BY student_id ORDER BY period)
QUALIFY risk_reasons <> ''
