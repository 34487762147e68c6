-- Mean review score per employee and year over review lines with an id, a whole year and a score.
WITH reviews AS (
    SELECT regexp_replace(employee_ref, '^\s+|\s+$', '', 'g') AS employee_id,
           CASE WHEN regexp_matches(review_year, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
                THEN CAST(trim(review_year) AS DOUBLE) END AS year_value,
           performance_score
    FROM appraisals
)
SELECT employee_id, CAST(year_value AS INTEGER) AS year, avg(performance_score) AS performance_score
FROM reviews
WHERE employee_id NOT IN ('', 'nan', 'NaN', 'None', 'NaT')
  AND year_value = floor(year_value)
  AND performance_score IS NOT NULL
GROUP BY employee_id, year_value
