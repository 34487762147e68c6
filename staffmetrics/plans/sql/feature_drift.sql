-- builds on: attrition_risk
-- Greatest gap between each feature's distribution in a month without outcome yet and in all months with one.
, long AS (
    UNPIVOT (SELECT period, left_next_6m IS NOT NULL AS labelled, CAST(tenure_months AS DOUBLE) AS tenure_months,
                    CAST(months_in_current_post AS DOUBLE) AS months_in_current_post, absence_days_12m, training_hours_12m,
                    coalesce(performance_score, (SELECT median(performance_score) FROM attrition_risk), 0.0) AS performance_score,
                    new_joiner_risk, coalesce(low_performance_risk, (SELECT median(low_performance_risk) FROM attrition_risk), 0.0) AS low_performance_risk,
                    high_absence_risk, low_training_risk, long_time_in_post_risk, segment_risk
             FROM attrition_risk)
    ON COLUMNS(* EXCLUDE (period, labelled)) INTO NAME feature VALUE x
),
rounded AS (SELECT period, labelled, feature, round(x, 6) AS x FROM long),
baseline AS (SELECT feature, x, count(*) AS n FROM rounded WHERE labelled GROUP BY ALL),
months AS (SELECT DISTINCT period FROM rounded WHERE NOT labelled),
counts AS (
    SELECT period, feature, x, sum(b) AS b, sum(m) AS m FROM (
        SELECT period, feature, x, n AS b, 0 AS m FROM baseline CROSS JOIN months
        UNION ALL SELECT period, feature, x, 0, count(*) FROM rounded WHERE NOT labelled GROUP BY ALL)
    GROUP BY ALL
),
shares AS (
    SELECT *, sum(b) OVER upto / sum(b) OVER (PARTITION BY period, feature) AS sb,
           sum(m) OVER upto / sum(m) OVER (PARTITION BY period, feature) AS sm
    FROM counts WINDOW upto AS (PARTITION BY period, feature ORDER BY x)
)
SELECT period, feature, max(abs(sb - sm)) AS drift, sum(x * b) / sum(b) AS baseline_mean, sum(x * m) / sum(m) AS period_mean
FROM shares GROUP BY period, feature
