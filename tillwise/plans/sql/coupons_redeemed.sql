SELECT campaign, count(*) AS coupons_redeemed FROM coupon_events WHERE redeemed GROUP BY ALL
