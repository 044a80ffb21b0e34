SELECT moment::DATE AS month_start, country, count(*) AS n_users
FROM (
    SELECT moment, id, arg_max(country, effective_start) AS country
    FROM (
        SELECT unnest(generate_series(
            date_trunc('month', min(effective_start)), max(effective_start), INTERVAL 1 MONTH
        )) AS moment
        FROM stored_users
    )
    JOIN stored_users ON effective_start <= moment AND moment < effective_end
    GROUP BY moment, id
)
GROUP BY ALL
