-- Unassigned 2017-18 students scoring at least 99 get their whole preference text.
SELECT student_id, school_year, submitted_at, entering_grade_level, overall_score, school_preferences,
       CASE WHEN school_year = '2017-18' AND school_assigned IS NULL AND overall_score >= 99
            THEN school_preferences ELSE school_assigned END AS school_assigned
FROM gt_results
