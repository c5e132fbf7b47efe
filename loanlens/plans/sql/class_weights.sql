-- Balanced weight per class: all rows / (classes * class rows).
WITH c AS (SELECT TARGET, count(*) AS n_rows FROM application_train GROUP BY 1)
SELECT CAST(TARGET AS INTEGER) AS TARGET, n_rows,
       (SELECT sum(n_rows) FROM c) / ((SELECT count(*) FROM c) * n_rows) AS weight
FROM c
