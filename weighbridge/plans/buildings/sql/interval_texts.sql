-- The rows of "bounded" with estimate and interval as text.
SELECT *, coalesce(printf('%.2f', est), 'NA')
    || ' (' || coalesce(printf('%.2f', lwr), 'NA') || ', ' || coalesce(printf('%.2f', upr), 'NA') || ')' AS text
FROM bounded
