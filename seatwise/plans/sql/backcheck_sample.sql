-- A tenth of each observer's forms.
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY observer_id) AS n_forms,
        row_number() OVER (PARTITION BY observer_id ORDER BY md5('4982392|unit|' || form_id)) AS draw_rank
    FROM (SELECT form_id, min(observer_id) AS observer_id FROM departures GROUP BY form_id)
)
SELECT form_id, observer_id, n_forms, (n_forms + 9) // 10 AS quota, draw_rank <= quota AS sampled FROM ranked
