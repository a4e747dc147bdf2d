SELECT product_id, count(*) FILTER (WHERE margin < 0) AS loss_lines, count(*) AS lines,
       sum(margin) FILTER (WHERE margin < 0) AS loss,
       count(*) FILTER (WHERE margin < 0) / count(*) AS loss_share
FROM fact GROUP BY product_id HAVING count(*) FILTER (WHERE margin < 0) > 0
