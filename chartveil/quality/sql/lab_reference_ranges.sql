WITH ranges AS (
    SELECT component_id, nullif(reference_low, '') AS reference_low,
        nullif(reference_high, '') AS reference_high, count(*) AS n_results
    FROM order_results
    GROUP BY ALL
),
-- Signs typed in a low bound with their modifier codes.
low_signs (precedence, sign, modifier) AS (
    VALUES (1, '> OR =', 'GE'), (2, '< OR =', 'LE'), (3, '<', 'GT'), (4, '>', 'LT')
),
-- High bounds known to be typed with a sign, each with its number and modifier code.
high_bounds (typed, bound, modifier) AS (
    VALUES ('>60', '60', 'GT'), ('>=60', '60', 'GE'), ('>9Immune', '9', 'LT'),
        ('<2.2', '2.2', 'LT'), ('<=60', '60', 'LE'), ('<100', '100', 'LT'), ('<=100', '100', 'LE')
)
SELECT component_id, reference_low, reference_high,
    nullif(trim(translate(reference_low, '<>', '').replace('OR', '').replace('=', ''), ' '), '')
        AS norm_range_low,
    coalesce(arg_min(l.modifier, l.precedence), 'EQ') AS norm_modifier_low,
    coalesce(h.bound, reference_high) AS norm_range_high,
    coalesce(h.modifier, if(reference_high IS NULL, 'NO', 'LE')) AS norm_modifier_high,
    n_results
FROM ranges
LEFT JOIN low_signs l ON contains(reference_low, l.sign)
LEFT JOIN high_bounds h ON h.typed = reference_high
GROUP BY component_id, reference_low, reference_high, h.bound, h.modifier, n_results
