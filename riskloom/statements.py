"""Reference queries in DuckDB SQL for validating job results on sample data.

Each query lives in an ``sql`` directory next to its job and references the input tables by name.
The queries favor clarity over scalability and share the fragments below via ``$name`` placeholders.
"""

from importlib.resources import files
from string import Template

from riskloom.questionnaire import FEATURES

_FEATURE_LIST = ", ".join(FEATURES)
_DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_SPLIT_EXPR = (
    "CASE WHEN bucket < 7000 THEN 'train' WHEN bucket < 8500 THEN 'val' ELSE 'test' END"
)

_NUMBERS_EXPR = f"""list_transform(fields, lambda f:
    CASE WHEN regexp_full_match(f, {_DECIMAL_PATTERN}) AND isfinite(TRY_CAST(f AS DOUBLE))
         THEN TRY_CAST(f AS DOUBLE) END)"""

_SLOTS_CTE = f"""slots AS (
    SELECT unnest({list(FEATURES)}) AS feature, CAST(unnest(range({len(FEATURES)})) AS INT) AS slot
)"""

_RESPONSES_CTE = f"""responses AS (
    SELECT *, diabetes_binary AS label, [{_FEATURE_LIST}] AS answers,
           len(list_filter(answers, lambda a: isfinite(a))) = len(answers) AS complete,
           CAST(CAST('0x' || md5('42:' || response_id)[:8] AS BIGINT) % 10000 AS INT) AS bucket,
           {_SPLIT_EXPR} AS split
    FROM survey_responses
)"""

_USABLE_CTE = (
    f"{_RESPONSES_CTE},\nusable AS (FROM responses WHERE complete AND label IN (0, 1))"
)

_LINES_CTE = f"""lines AS (
    SELECT *, list_transform(string_split(line_text, ','), lambda f: trim(f, ' ')) AS fields,
           {_NUMBERS_EXPR} AS numbers,
           coalesce(len(fields) = 22 AND list_count(numbers) = 22 AND numbers[1] IN (0, 1), false)
               AS accepted
    FROM survey_csv_lines WHERE line_no <> 1
)"""

_ARCHIVE_CTE = """archive AS (
    SELECT *, list_transform(string_split(line_text, ','), lambda f: trim(f, ' ')) AS fields
    FROM archive_csv_lines WHERE line_text IS NOT NULL
),
headers AS (SELECT file_name, line_text AS header, fields AS names FROM archive WHERE line_no = 1),
data_lines AS (
    FROM archive JOIN headers USING (file_name)
    WHERE line_text <> header AND len(fields) = len(names)
)"""

# Requires a ``basis`` table with the ``answers`` to fit on; $standardized applies the scaling.
_SCALING_CTE = f"""{_SLOTS_CTE},
scaling AS (
    SELECT list(mean ORDER BY slot) AS means, list(std ORDER BY slot) AS deviations
    FROM (
        SELECT slot, avg(x) AS mean, CASE WHEN min(x) < max(x) THEN stddev_samp(x) END AS std
        FROM (SELECT slot, answers[slot + 1] AS x FROM basis, slots) GROUP BY slot
    )
)"""

_STANDARDIZED_EXPR = (
    "list_transform(answers, lambda x, i: coalesce((x - means[i]) / deviations[i], 0))"
)

_OUTCOME_COUNTS_EXPR = """count(*) FILTER (prediction = 1 AND true_label = 1) AS tp,
    count(*) FILTER (prediction = 0 AND true_label = 0) AS tn,
    count(*) FILTER (prediction = 1 AND true_label = 0) AS fp,
    count(*) FILTER (prediction = 0 AND true_label = 1) AS fn"""

_RATES_EXPR = """coalesce(tp / nullif(tp + fn, 0), 0) AS sensitivity,
    coalesce(tn / nullif(tn + fp, 0), 0) AS specificity"""

_VALID_PREDICTIONS_CTE = (
    "decided AS (FROM scored_rows WHERE true_label IN (0, 1) AND prediction IN (0, 1))"
)

_RANKABLE_CTE = (
    "rankable AS (FROM scored_rows WHERE true_label IN (0, 1) AND NOT isnan(raw_score))"
)

# Rank-sum formula for AUC. Requires a ``midrank`` column: the average rank of tied scores.
_RANK_SUM_AUC_EXPR = """(sum(midrank * true_label) - sum(true_label) * (sum(true_label) + 1) / 2)
    / nullif(sum(true_label) * sum(1 - true_label), 0)"""

_CURRENT_RECORDS_CTE = """current_records AS (
    SELECT *, CASE WHEN isfinite(train_time) AND train_time > 0 THEN train_time END AS seconds
    FROM metric_records
    QUALIFY row_number() OVER (
        PARTITION BY study_id, algorithm, num_vms ORDER BY written_at DESC, record_id DESC
    ) = 1
)"""

_READABLE_FILES_CTE = """readable_files AS (
    SELECT *, doc ->> 'algorithm' AS algorithm, TRY_CAST(doc ->> 'num_vms' AS INT) AS num_vms
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc FROM metric_files)
    WHERE json_type(doc, 'algorithm') = 'VARCHAR' AND json_type(doc, 'num_vms') LIKE '%INT'
      AND num_vms IS NOT NULL
)"""

_SQL_FRAGMENTS = {
    "features": _FEATURE_LIST,
    "decimal": _DECIMAL_PATTERN,
    "split": _SPLIT_EXPR,
    "numbers": _NUMBERS_EXPR,
    "slots": _SLOTS_CTE,
    "responses": _RESPONSES_CTE,
    "usable": _USABLE_CTE,
    "lines": _LINES_CTE,
    "archive": _ARCHIVE_CTE,
    "scaling": _SCALING_CTE,
    "standardized": _STANDARDIZED_EXPR,
    "outcome_counts": _OUTCOME_COUNTS_EXPR,
    "rates": _RATES_EXPR,
    "decided": _VALID_PREDICTIONS_CTE,
    "rankable": _RANKABLE_CTE,
    "rank_sum_auc": _RANK_SUM_AUC_EXPR,
    "current_records": _CURRENT_RECORDS_CTE,
    "readable_files": _READABLE_FILES_CTE,
}


def render_sql(statement: str) -> str:
    """Substitute the shared SQL fragments into a statement template."""
    return Template(statement).substitute(_SQL_FRAGMENTS)


def sql_statements() -> dict[str, str]:
    """Return all rendered SQL statements, keyed by job name."""
    folders = [
        files("riskloom") / package / "sql" for package in ("plans", "streaming")
    ]
    paths = sorted((file for folder in folders for file in folder.iterdir()), key=str)
    return {
        file.name.removesuffix(".sql"): render_sql(file.read_text("utf-8"))
        for file in paths
    }
