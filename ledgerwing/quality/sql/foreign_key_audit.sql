SELECT *, count(*) AS n_rows FROM orphans GROUP BY ALL
