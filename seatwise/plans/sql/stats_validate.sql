-- Broken plausibility rules of the delivered statistics.
WITH tested AS (
    SELECT phase, route_code, hr,
        route_code IS NULL OR hr IS NULL OR hr NOT BETWEEN 0 AND 23 AS bad_key,
        n IS NULL OR n < 1 AS bad_count,
        count(*) OVER (PARTITION BY phase, route_code, hr) > 1 AS repeated,
        len([x FOR x IN [mean, iqr, p25, p50, p75] IF isfinite(x)]) < 5 AS missing_figure,
        NOT missing_figure AND (mean < 0 OR NOT (0 <= p25 AND p25 <= p50 AND p50 <= p75)) AS bad_order,
        NOT missing_figure AND abs(iqr - (p75 - p25)) > 1e-6 AS bad_iqr,
        NOT missing_figure AND p75 = 0 AS zero_p75
    FROM hourly_stats
)
SELECT phase, route_code, hr, rule, count(*) AS n_rows
FROM tested UNPIVOT (broken FOR rule IN (bad_key, bad_count, repeated, missing_figure, bad_order, bad_iqr, zero_p75))
WHERE broken GROUP BY ALL
