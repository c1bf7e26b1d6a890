"""Constants of the salary workflow: defaults, limits and search spaces.

Rules, the skill vocabulary and pay models are data (tables); the values here
are the fixed behaviour of the workflow around them.
"""

from __future__ import annotations

# Text given to a record whose skills are missing.
DEFAULT_SKILLS_TEXT = "Python, SQL"

# Scores below this many rupees are shown as this value.
SALARY_FLOOR_INR = 300_000.0

# Rupees per lakh.
RUPEES_PER_LAKH = 100_000.0

# Gains at or below this many rupees are not worth recommending.
MIN_RECOMMENDED_GAIN_INR = 1_000.0

# How many skill recommendations a profile gets.
TOP_RECOMMENDATIONS = 3

# The form's default profile.
DEFAULT_PROFILE = {
    "Job_Title": "Data Scientist",
    "Experience_Years": 3.0,
    "Education_Level": "Bachelor's",
    "Location": "Bangalore",
    "skill_list": ["Python", "SQL"],
}

# The form's experience limits: 0 to 20 years in half-year steps.
EXPERIENCE_MIN = 0.0
EXPERIENCE_MAX = 20.0
EXPERIENCE_STEP = 0.5

# Years swept by the experience response curve.
CURVE_YEARS = list(range(0, 21))

# Seed of every random choice (split, sample, folds, models, search).
SEED = 42

# Test share of the train/test split.
TEST_FRACTION = 0.2

# Number of cross-validation folds.
NUM_FOLDS = 3

# Text values that CSV uploads use for a missing field (pandas' default list).
CSV_MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# The six columns an uploaded CSV file carries, in their standard order.
UPLOAD_COLUMNS = [
    "Job_Title", "Experience_Years", "Education_Level", "Location", "Skills",
    "Salary_INR",
]

# A row arriving more than this many hours after submission is late.
LATE_AFTER_HOURS = 48

# Regressor presets: name -> parameters.
ELASTIC_NET = {"alpha": 0.4, "l1_ratio": 0.7}
RANDOM_FOREST = {"num_trees": 50, "max_depth": 12}
BOOSTED_FAST = {"rounds": 100, "depth": 5, "rate": 0.1}
BOOSTED_SLOW = {"rounds": 100, "depth": 6, "rate": 0.05}

# Hyper-parameter spaces of the two boosted-tree searches and how many
# settings each search draws.
FAST_SPACE = {"rounds": [50, 100, 150], "depth": [4, 6, 8], "rate": [0.05, 0.1, 0.2]}
FAST_SPACE_DRAWS = 8
SLOW_SPACE = {"rounds": [600, 800, 1000], "depth": [4, 5, 6], "rate": [0.03, 0.05, 0.07]}
SLOW_SPACE_DRAWS = 10

# Bins of the tree learners; 64 keeps half-year experience values apart.
TREE_MAX_BINS = 64
