-- Slashes become commas in 2017-18 preference lists.
SELECT student_id, school_year, submitted_at, entering_grade_level, overall_score,
       CASE WHEN school_year = '2017-18' THEN replace(school_preferences, '/', ',')
            ELSE school_preferences END AS school_preferences,
       school_assigned
FROM gt_results
