-- RMSE of 0/1 predictions (p = 1 - EXT_SOURCE_2 above 0.5) against the label.
SELECT count(*) AS n,
       sqrt(avg(power(TARGET - CASE WHEN 1 - EXT_SOURCE_2 > 0.5 THEN 1 ELSE 0 END, 2))) AS rmse
FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL
