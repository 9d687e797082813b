SELECT lineId, receiptId, timeOrder, productId, quantity FROM orderline_feed
QUALIFY row_number() OVER (PARTITION BY lineId ORDER BY timeArrived NULLS LAST, receiptId NULLS LAST,
  timeOrder NULLS LAST, productId NULLS LAST, quantity NULLS LAST) = 1
