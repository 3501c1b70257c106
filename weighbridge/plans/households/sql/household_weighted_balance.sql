-- Internet access by region, rurality and heating, with a chi-squared test per block that respects the design.
WITH leveled AS (
    SELECT *, unnest(['Region', 'Rurality', 'Home Heating']) AS block,
        unnest([
            if(regionc IN (1, 2, 3, 4), regionc::VARCHAR, NULL),
            if(uatyp IN ('U', 'R'), uatyp, NULL),
            if(heathome IN (0, 1), heathome::VARCHAR, NULL)
        ]) AS level
    FROM households
    WHERE nweight > 0 AND internet IN (0, 1)
),
kept AS (
    SELECT * FROM leveled WHERE level IS NOT NULL
),
weighted AS ({{households/household_weights}}),
totals AS (
    SELECT block, level, repl, is_base, count(*) AS n, sum(greatest(w, 0)) AS mass,
        sum(greatest(w, 0) * internet) AS online
    FROM weighted
    GROUP BY ALL
),
gaps AS (
    SELECT *, mass / nullif(sum(mass) OVER whole, 0) AS share, online / nullif(mass, 0) AS est,
        if(mass > 0, share * (est - sum(online) OVER whole / sum(mass) OVER whole), 0) AS gap
    FROM totals
    WINDOW whole AS (PARTITION BY block, repl)
),
levels AS (
    SELECT b.block, b.level, b.n, b.share, b.est, b.gap, 4 * avg(pow(r.gap - b.gap, 2)) AS gap_variance
    FROM gaps b JOIN gaps r USING (block, level)
    WHERE b.is_base AND NOT r.is_base
    GROUP BY ALL
),
tests AS (
    SELECT *, (count(*) OVER whole - 1)::INTEGER AS dof, sum(gap_variance / share) OVER whole AS noise,
        if(noise < 1e-18, NULL, dof * sum(gap * gap / share) OVER whole / noise) AS chi2
    FROM levels
    WINDOW whole AS (PARTITION BY block)
),
tails AS ({{exams/chi_squared_tail}})
SELECT block, level, n, share, est, dof, if(chi2 < 1e-9, 0, chi2) AS chi2, if(tail < 1e-9, 0, tail) AS p_value
FROM tails
