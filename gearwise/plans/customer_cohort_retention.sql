, om AS (SELECT customer_id, year(order_date) * 12 + month(order_date) AS m FROM cur_orders),
first AS (SELECT customer_id, min(m) AS cohort_m FROM om GROUP BY customer_id),
sizes AS (SELECT cohort_m, count(*) AS cohort_size FROM first GROUP BY cohort_m),
act AS (
  SELECT f.cohort_m, o.m - f.cohort_m AS k, count(DISTINCT o.customer_id) AS active_customers
  FROM om o JOIN first f USING (customer_id) GROUP BY 1, 2)
SELECT printf('%04d-%02d', CAST((a.cohort_m - 1) // 12 AS INTEGER), CAST((a.cohort_m - 1) % 12 + 1 AS INTEGER))
         AS cohort_month,
       CAST(a.k AS INTEGER) AS months_since_first, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(a.active_customers AS BIGINT) AS active_customers,
       CAST(a.active_customers AS DOUBLE) / s.cohort_size AS retention_rate
FROM act a JOIN sizes s USING (cohort_m)
