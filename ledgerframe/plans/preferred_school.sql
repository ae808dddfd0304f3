-- First comma position and first-choice school of 2017-18 rows after slashes become commas.
WITH n AS (
    SELECT replace(school_preferences, '/', ',') AS school_preferences
    FROM gt_results WHERE school_year = '2017-18'
)
SELECT school_preferences,
       CAST(strpos(school_preferences, ',') AS INTEGER) AS comma_index,
       CASE WHEN strpos(school_preferences, ',') > 0
            THEN left(school_preferences, strpos(school_preferences, ',') - 1)
            ELSE school_preferences END AS preferred_school
FROM n
