WITH passed AS (
    SELECT student_id, sum(credits) AS earned
    FROM (SELECT DISTINCT student_id, course_id, credits FROM student_performance_master WHERE average_score >= 40)
    GROUP BY ALL
), tried AS (
    SELECT student_id, sum(credits) FILTER (average_score IS NOT NULL) AS attempted,
           sum(round(average_score * 100)::BIGINT * credits) AS points
    FROM student_performance_master
    GROUP BY ALL
)
SELECT student_id, coalesce(attempted, 0)::BIGINT AS credits_attempted, coalesce(earned, 0)::BIGINT AS credits_earned,
       (2 * points + attempted) // (2 * attempted) / 100 AS weighted_score
FROM tried LEFT JOIN passed USING (student_id)
