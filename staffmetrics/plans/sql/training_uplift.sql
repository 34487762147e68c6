-- builds on: learning_performance, performance_yearly
-- Change in review score of trained employees against untrained ones of the same year, country, entity and earlier score.
, changes AS (
    SELECT p.year, p.country, p.entity, p.trained_flag AS trained, round(b.performance_score, 6) AS earlier,
           n.performance_score - b.performance_score AS change
    FROM learning_performance p
    JOIN performance_yearly n ON n.employee_id = p.employee_id AND n.year = p.year
    JOIN performance_yearly b ON b.employee_id = p.employee_id AND b.year = p.year - 1
),
matched AS (
    SELECT t.year, t.country, t.change,
           (SELECT avg(u.change) FROM changes u WHERE u.trained = 0 AND u.year = t.year AND u.earlier = t.earlier
                AND u.country IS NOT DISTINCT FROM t.country AND u.entity IS NOT DISTINCT FROM t.entity) AS expected
    FROM changes t WHERE t.trained = 1
),
compared AS (
    SELECT year, country, count(*) AS matched, avg(change) AS actual, avg(expected) AS expected
    FROM matched WHERE expected IS NOT NULL GROUP BY ALL
)
SELECT c.year, c.country, count(*) FILTER (c.trained = 1) AS trained, count(*) FILTER (c.trained = 0) AS untrained,
       coalesce(any_value(m.matched), 0) AS matched, round(round(any_value(m.actual), 10), 6) AS change_trained,
       round(round(any_value(m.expected), 10), 6) AS change_expected, round(round(any_value(m.actual - m.expected), 10), 6) AS uplift
FROM changes c LEFT JOIN compared m ON m.year = c.year AND m.country IS NOT DISTINCT FROM c.country
GROUP BY c.year, c.country
