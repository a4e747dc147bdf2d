SELECT * FROM cust
