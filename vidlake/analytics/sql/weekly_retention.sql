-- uses: clean_events
WITH weeks AS (SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS monday FROM clean_events),
cohorts AS (SELECT user_id, min(monday) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS week_offset,
       count(*) AS active_users, cohort_users, count(*) / cohort_users AS share
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week_offset, cohort_users
