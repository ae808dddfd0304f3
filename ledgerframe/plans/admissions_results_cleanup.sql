-- The whole clean-up: grades, single-preference assignment, separators, first choice, blank rows.
WITH s1 AS (
    SELECT student_id, school_year, submitted_at,
           CASE WHEN school_year = '2017-18' AND entering_grade_level IS NULL THEN 1
                ELSE entering_grade_level END AS entering_grade_level,
           overall_score, school_preferences, school_assigned
    FROM gt_results
),
s2 AS (
    SELECT student_id, school_year, submitted_at, entering_grade_level, overall_score, school_preferences,
           CASE WHEN school_year = '2017-18' AND school_assigned IS NULL AND overall_score >= 99
                THEN school_preferences ELSE school_assigned END AS school_assigned
    FROM s1
),
s3 AS (
    SELECT student_id, school_year, submitted_at, entering_grade_level, overall_score,
           CASE WHEN school_year = '2017-18' THEN replace(school_preferences, '/', ',')
                ELSE school_preferences END AS school_preferences,
           school_assigned
    FROM s2
),
s4 AS (
    SELECT student_id, school_year, submitted_at, entering_grade_level, overall_score, school_preferences,
           CASE WHEN school_year = '2017-18' AND overall_score = 99
                     AND (school_assigned IS NULL OR lower(trim(school_assigned)) = 'none')
                THEN CASE WHEN strpos(school_preferences, ',') > 0
                          THEN left(school_preferences, strpos(school_preferences, ',') - 1)
                          ELSE school_preferences END
                ELSE school_assigned END AS school_assigned
    FROM s3
)
SELECT * FROM s4 WHERE NOT (school_year = '2018-19' AND submitted_at IS NULL)
