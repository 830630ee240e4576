WITH coded AS (
    SELECT lower(juris_name) AS place, label_category, label_class
    FROM labeled_permits WHERE label_category IS NOT NULL AND label_class IS NOT NULL
), categories AS (
    SELECT place, label_category, count(*) AS in_category, sum(count(*)) OVER (PARTITION BY place) AS in_place
    FROM coded GROUP BY place, label_category
)
SELECT categories.place, categories.label_category, label_class,
       count(*) FILTER (coded.label_category = categories.label_category) AS observed,
       in_category * count(*) / in_place AS expected
FROM categories JOIN coded ON coded.place IS NOT DISTINCT FROM categories.place
GROUP BY categories.place, categories.label_category, label_class, in_category, in_place
