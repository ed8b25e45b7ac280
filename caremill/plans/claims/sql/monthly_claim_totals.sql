-- Each member's claims and payments per month, for services from :period_start to :period_end.
-- A claim counts by its newest version, which may have moved it into or out of the period.
WITH versions AS (
  SELECT member_id, service_start_date, paid_amount, row_number() OVER newest_first AS place
  FROM {claims}
  WINDOW newest_first AS (
    PARTITION BY claim_id
    ORDER BY last_updated_at DESC, loaded_at DESC, paid_amount DESC, service_start_date DESC,
             member_id DESC
  )
)
SELECT :period_start AS period_start, member_id,
       trunc(service_start_date, 'MONTH') AS service_month, count(*) AS claim_count,
       round(sum(paid_amount) FILTER (WHERE abs(paid_amount) < double('Infinity')), 2) AS paid_total
FROM versions
WHERE place = 1 AND service_start_date >= :period_start AND service_start_date <= :period_end
GROUP BY member_id, service_month
