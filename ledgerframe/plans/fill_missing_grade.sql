-- 2017-18 rows with a NULL entering grade get grade 1.
SELECT student_id, school_year, submitted_at,
       CASE WHEN school_year = '2017-18' AND entering_grade_level IS NULL THEN 1
            ELSE entering_grade_level END AS entering_grade_level,
       overall_score, school_preferences, school_assigned
FROM gt_results
