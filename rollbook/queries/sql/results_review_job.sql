SELECT 'subject' AS chart, row_number() OVER (ORDER BY average_mark DESC, course_id)::INTEGER AS position,
       subject_label AS label, average_mark AS value
FROM subject_top_10
UNION ALL
SELECT 'semester', row_number() OVER (ORDER BY year, semester)::INTEGER, period, average_mark FROM semester_table
UNION ALL
SELECT 'classification', CASE classification[1] WHEN 'H' THEN 1 WHEN 'L' THEN 2 ELSE 3 END, classification, count
FROM classification_counts
UNION ALL
SELECT 'risk_factor', row_number() OVER (ORDER BY count DESC, risk_factor)::INTEGER, risk_factor, count
FROM risk_factor_counts
