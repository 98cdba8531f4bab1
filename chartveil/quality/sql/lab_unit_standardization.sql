WITH units AS (
    SELECT component_id, nullif(reference_unit, '') AS reference_unit, count(*) AS n_results
    FROM order_results
    GROUP BY ALL
),
-- Local unit words with their standard spelling.
spellings (precedence, word, standard) AS (
    VALUES (1, 'cells', 'cell'), (2, 'Thousand', 'K'), (3, 'Units', 'U'), (4, 'MCG', 'UG')
)
SELECT component_id, reference_unit,
    coalesce(arg_min(replace(reference_unit, word, standard), precedence), reference_unit)
        AS result_unit,
    n_results
FROM units
LEFT JOIN spellings ON contains(reference_unit, word)
GROUP BY component_id, reference_unit, n_results
