SELECT
    coddep, codreg, ptot,
    (sum(ptot) OVER (PARTITION BY codreg))::BIGINT AS covered_ptot,
    ptot / nullif(covered_ptot, 0) AS ratio
FROM departments
WHERE coddep IN (SELECT coddep FROM covered_departments)
