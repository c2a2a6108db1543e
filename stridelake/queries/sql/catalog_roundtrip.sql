FROM customer_landing
