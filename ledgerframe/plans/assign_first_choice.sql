-- After slashes become commas, unplaced 2017-18 students scoring 99 get their first choice.
WITH n AS (
    SELECT student_id, school_year, submitted_at, entering_grade_level, overall_score,
           CASE WHEN school_year = '2017-18' THEN replace(school_preferences, '/', ',')
                ELSE school_preferences END AS school_preferences,
           school_assigned
    FROM gt_results
)
SELECT student_id, school_year, submitted_at, entering_grade_level, overall_score, school_preferences,
       CASE WHEN school_year = '2017-18' AND overall_score = 99
                 AND (school_assigned IS NULL OR lower(trim(school_assigned)) = 'none')
            THEN CASE WHEN strpos(school_preferences, ',') > 0
                      THEN left(school_preferences, strpos(school_preferences, ',') - 1)
                      ELSE school_preferences END
            ELSE school_assigned END AS school_assigned
FROM n
