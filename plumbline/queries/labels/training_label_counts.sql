SELECT feature, subset, label, count(*) AS examples, count(*) / sum(count(*)) OVER (PARTITION BY feature, subset) AS share
FROM {{training_examples}}
GROUP BY feature, subset, label
