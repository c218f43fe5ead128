-- Page urls whose stored salary text took at least two values (NULL counts as one).
SELECT url,
       count(*)                                                   AS versions,
       count(DISTINCT Salary) + max(CASE WHEN Salary IS NULL THEN 1 ELSE 0 END) AS salaries,
       arg_min_null(Salary, seq)                                     AS first_salary,
       arg_max_null(Salary, seq)                                     AS last_salary
FROM posting_sheet
WHERE url IS NOT NULL
GROUP BY url
HAVING count(DISTINCT Salary) + max(CASE WHEN Salary IS NULL THEN 1 ELSE 0 END) >= 2
