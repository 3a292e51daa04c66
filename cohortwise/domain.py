"""Domain constants for the faculty: programs, grade scale, course rules and questionnaire targets."""

SEED = 42

# Lowercase names of the five programs, mapped to their department codes.
PROGRAMS = {
    "artificial intelligence": "AI",
    "computer science": "CS",
    "information systems": "IS",
    "information technology": "IT",
    "operation research & decision support": "DS",
}

# Names that identify a department in a label. The plural "operations" spelling is an alias, not a valid program.
DEPARTMENT_ALIASES = {**PROGRAMS, "operations research & decision support": "DS"}

# Letter grades from worst to best, mapped to (ordinal, default grade points).
GRADE_SCALE = {
    "F": (1, 0.0),
    "Abs": (2, 0.0),
    "Con": (3, 0.0),
    "D": (4, 2.0),
    "D+": (5, 2.2),
    "C": (6, 2.4),
    "C+": (7, 2.7),
    "P": (8, 0.0),
    "B": (9, 3.0),
    "B+": (10, 3.3),
    "A": (11, 3.7),
    "A+": (12, 4.0),
}
FAILING_GRADES = tuple(
    grade
    for grade, (ordinal, _) in GRADE_SCALE.items()
    if ordinal < GRADE_SCALE["D"][0]
)

# Per-attempt marks and per-course features, as spelled in column names.
MARKS = ("grade", "points", "termWork", "examWork", "result")
COURSE_FEATURES = (*MARKS, "registered")

# Strings that represent a missing value in CSV exports.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "None", "NULL", "null")

# Code prefixes of the courses that the faculty teaches itself.
FACULTY_PREFIXES = ("AI", "CS", "DS", "HU", "IS", "IT", "MA", "ST", "TR")
HUMANITIES_PREFIX = "HU"

# Levels taken before a department is chosen, and the course type that still leaks that choice.
EARLY_LEVELS = ("first level", "second level")
SPECIALIZATION_TYPE = "specialization mandatory"

# Question numbers in each department's subscale.
SUBSCALES = {
    "AI": (2, 6, 8, 12, 16, 20),
    "CS": (1, 3, 5, 7, 11, 14, 17),
    "DS": (2, 6, 12, 15, 19),
    "IS": (11, 13, 15, 17, 19),
    "IT": (4, 9, 10, 13, 18),
}

# Maximum points per answer, and the minimum total scores for a strong and a moderate fit.
MAX_ANSWER_POINTS = 3.0
STRONG_FIT_THRESHOLD = 45.0
MODERATE_FIT_THRESHOLD = 30.0

# Questionnaire validation thresholds. Overlap is an upper bound; the others are lower bounds.
METRIC_TARGETS = {
    "declared_match": 0.6,
    "advisor_match": 0.7,
    "min_alpha": 0.65,
    "min_retest": 0.7,
    "max_overlap": 0.8,
}

# Default weights of the model probability and the normalized questionnaire score in a recommendation.
MODEL_WEIGHT = 0.5
QUESTIONNAIRE_WEIGHT = 0.5
