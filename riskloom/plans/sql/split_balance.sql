-- Each split's size, prevalence and largest standardized gap to the means of the whole.
WITH $usable,
basis AS (FROM usable),
$scaling,
scaled AS (SELECT split, label, $standardized AS z FROM usable, scaling),
shifts AS (
    SELECT split, count(*) AS n, count(*) FILTER (label = 1) AS positives,
        abs(avg(z[slot + 1])) AS shift
    FROM scaled, slots GROUP BY split, slot
)
SELECT split, coalesce(max(n), 0) AS n_rows, max(n) / (SELECT count(*) FROM usable) AS row_share,
    coalesce(max(positives), 0) AS n_positive, max(positives / n) AS prevalence,
    max(shift) AS max_shift
FROM (VALUES ('train'), ('val'), ('test')) splits(split) LEFT JOIN shifts USING (split)
GROUP BY split
