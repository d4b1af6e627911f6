-- Each site's yearly share of positives, against its year before and against all sites.
WITH labelled AS (
    FROM survey_responses
    WHERE diabetes_binary IN (0, 1) AND site_id IS NOT NULL AND survey_year IS NOT NULL
),
yearly AS (
    SELECT site_id, survey_year, count(*) AS n_rows,
        count(*) FILTER (diabetes_binary = 1) AS n_positive, avg(diabetes_binary) AS prevalence
    FROM labelled GROUP BY site_id, survey_year
)
SELECT this.*, this.prevalence - earlier.prevalence AS yearly_change,
    (SELECT avg(diabetes_binary) FROM labelled WHERE survey_year = this.survey_year)
        AS all_sites_prevalence
FROM yearly this
LEFT JOIN yearly earlier
    ON earlier.site_id = this.site_id AND earlier.survey_year = this.survey_year - 1
