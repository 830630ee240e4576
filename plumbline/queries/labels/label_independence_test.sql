-- The tail of the distribution is a finite sum of Poisson terms. Odd degrees of freedom add erfc(sqrt(x)),
-- taken from its series for small x and from Craig's integral otherwise.
WITH tables AS (
    SELECT place, sum(observed)::BIGINT AS examples,
           (count(DISTINCT label_category) - 1) * (count(DISTINCT label_class) - 1) AS dof,
           CASE WHEN dof = 1 THEN sum(pow(greatest(abs(observed - expected) - 0.5, 0), 2) / expected)
                ELSE sum(pow(observed - expected, 2) / expected) END AS statistic,
           greatest(statistic, 1e-9) / 2 AS x
    FROM {{label_contingency}}
    GROUP BY place
), tails AS (
    SELECT *, CASE WHEN statistic < 1e-9 THEN 1 ELSE
        coalesce(list_sum(list_transform(
            range(dof // 2), lambda k: exp((k + dof % 2 / 2) * ln(x) - x - lgamma(k + dof % 2 / 2 + 1))
        )), 0) + CASE
            WHEN dof % 2 = 0 THEN 0
            WHEN x < 1 THEN 1 - list_sum(list_transform(range(30), lambda k: exp((k + 0.5) * ln(x) - x - lgamma(k + 1.5))))
            ELSE list_avg(list_transform(range(400), lambda k: exp(-x / pow(sin((k + 0.5) * pi() / 800), 2))))
        END
    END AS tail
    FROM tables
)
SELECT place, examples, dof, if(statistic < 1e-9, 0, statistic) AS chi2, if(tail < 1e-9, 0, tail) AS p_value,
       tail < 0.05 AS significant
FROM tails
