"""Column definitions for the health questionnaire used by the bundled jobs."""

LABEL = "diabetes_binary"

# The 21 predictor columns, in the order used by the feature vector and the CSV exports.
FEATURES = (
    "highbp",
    "highchol",
    "cholcheck",
    "bmi",
    "smoker",
    "stroke",
    "heartdiseaseorattack",
    "physactivity",
    "fruits",
    "veggies",
    "hvyalcoholconsump",
    "anyhealthcare",
    "nodocbccost",
    "genhlth",
    "menthlth",
    "physhlth",
    "diffwalk",
    "sex",
    "age",
    "education",
    "income",
)

# The columns of a CSV export, and the first field of its header line.
CSV_COLUMNS = (LABEL, *FEATURES)
CSV_HEADER_MARKER = "Diabetes_binary"

# Features common to the archived exports from earlier years.
ARCHIVE_FEATURES = tuple(
    name
    for name in FEATURES
    if name not in ("cholcheck", "fruits", "veggies", "diffwalk")
)

# Categorical features, whose values are codes rather than quantities.
CODED_FEATURES = ("genhlth", "age", "education", "income")

# Imputation strategy per feature: mean for BMI, median for the day counts, and mode for binary
# and categorical features.
IMPUTATION_STRATEGIES = dict.fromkeys(FEATURES, "mode") | {
    "bmi": "mean",
    "menthlth": "median",
    "physhlth": "median",
}
