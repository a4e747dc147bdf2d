SELECT product_id, avg_cost, lines FROM cost
