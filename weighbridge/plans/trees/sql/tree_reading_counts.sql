-- Number of readings per tree.
SELECT tree, count(*) AS n, count(circumference) AS n_measured FROM tree_readings GROUP BY tree
