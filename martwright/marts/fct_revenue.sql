-- Card charges once per line of their order, daily advertising income, and orders paid another way.
SELECT * EXCLUDE (origin) FROM revenue_with_origin
