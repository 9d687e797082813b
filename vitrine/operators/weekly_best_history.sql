-- Every midnight in range ranks the lines of its closed week directly.
WITH days AS (
  SELECT CAST(d AS DATE) AS as_of_day
  FROM generate_series(CAST($first_day AS TIMESTAMP), CAST($last_day AS TIMESTAMP),
                       INTERVAL 1 DAY) t(d)
), units AS (
  SELECT dd.as_of_day, dr.productId, CAST(coalesce(sum(dr.quantity), 0) AS BIGINT) AS units
  FROM days dd
  JOIN receipt rc ON rc.timeOrder BETWEEN CAST(dd.as_of_day AS TIMESTAMP) - INTERVAL 7 DAY
                                      AND CAST(dd.as_of_day AS TIMESTAMP)
  JOIN detailreceipt dr ON dr.receiptId = rc.id
  WHERE dr.productId IS NOT NULL
  GROUP BY 1, 2
)
SELECT as_of_day, CAST(row_number() OVER (PARTITION BY as_of_day
                       ORDER BY units DESC, productId DESC) AS INTEGER) AS position,
       productId, units
FROM units
QUALIFY position <= $n
