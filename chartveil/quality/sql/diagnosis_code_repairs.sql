WITH malformed AS (
    SELECT icd9_code, count(*) AS n_rows
    FROM (SELECT icd9_code FROM pat_enc_dx UNION ALL SELECT icd9_code FROM problem_list)
    WHERE icd9_code <> ''
        AND NOT regexp_full_match(icd9_code, '([0-9]{3}|V[0-9]{2}|E[0-9]{3})([.][0-9]{1,2})?')
    GROUP BY icd9_code
),
parts AS (
    SELECT icd9_code, n_rows, generate_subscripts(pieces, 1)::INTEGER AS part_no,
        upper(trim(unnest(pieces), ' ')) AS part
    FROM (SELECT *, string_split(replace(icd9_code, ';', ','), ',') AS pieces FROM malformed)
),
cut AS (
    SELECT *, if(part LIKE 'E%', 4, 3) AS width, left(part, width) AS category,
        ltrim(substr(part, width + 1), '.') AS detail
    FROM parts
)
SELECT icd9_code, part_no,
    CASE WHEN regexp_full_match(part, '([0-9]{3}|V[0-9]{2}|E[0-9]{3})[.]?[0-9]{0,2}')
        THEN if(detail = '', category, category || '.' || detail)
    END AS proposed_code,
    n_rows
FROM cut
