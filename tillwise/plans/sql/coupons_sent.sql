SELECT household_key, count(*) AS coupons_sent FROM coupon_events WHERE sent GROUP BY ALL
