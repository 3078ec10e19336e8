-- Judges the rows of ``measured``, which the using statement supplies.
-- uses: measured
SELECT relation_name, rule[1] AS check_name, rule[2] AS comparator, rule[3]::DOUBLE AS threshold,
       rule[4]::DOUBLE AS observed,
       coalesce(CASE comparator WHEN '=' THEN observed = threshold WHEN '>' THEN observed > threshold
                                WHEN '>=' THEN observed >= threshold ELSE observed <= threshold END, false) AS passed
FROM (SELECT relation_name, unnest(rules) AS rule FROM measured)
