SELECT c.display,
    c.mailer,
    c.lift AS combined_lift,
    d.lift AS display_lift,
    m.lift AS mailer_lift,
    c.lift - d.lift - m.lift AS synergy
FROM promo_lift_matrix c
LEFT JOIN promo_lift_matrix d ON d.display = c.display AND d.mailer = '0'
LEFT JOIN promo_lift_matrix m ON m.display = '0' AND m.mailer = c.mailer
WHERE c.display <> '0' AND c.mailer <> '0'
