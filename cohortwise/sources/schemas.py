"""Schema definitions as DDL strings.

JSON keys are case-sensitive and keep the portal's camel case. Table columns use the same names in
lowercase, so one definition serves both.
"""

STUDENT = """struct<
    gpa: double, total: double, grade4TotalCourses: double, percentage: double,
    program: struct<name: string, minGpa: double>>"""

COURSE = """struct<
    code: string, name: string, arabicName: string, numOfHours: int,
    level: struct<name: string>, term: struct<name: string>, type: struct<name: string>,
    courseDescription: struct<courseDescription: string>>"""

MARKS_AND_TERM = """
    grade string, points double, termWork double, examWork double, result double,
    level struct<name: string>, term struct<name: string>"""

ATTEMPT = """struct<
    code: string, name: string, credit_hours: int, level: string, term: string, type: string,
    grade: string, points: double, termWork: double, examWork: double, result: double,
    register_level: string, register_term: string>"""

PROFILE = "program string, min_gpa double, gpa double, total double, max_total double, percentage double"

TRANSCRIPT = f"id bigint, {PROFILE}, courses array<{ATTEMPT}>, error string, failed_original_studentId bigint"

# The subset of transcript fields used to build a training table.
TRANSCRIPT_MARKS = """
    id bigint, program string, min_gpa double, gpa double,
    courses array<struct<
        code: string, grade: string, points: double, termWork: double, examWork: double, result: double>>"""

CATALOG = """
    code string, name string, arabicName string, creditHours int,
    type string, level string, term string, courseDescription string"""

COURSE_LIST = "code string, name string"

DESCRIBED_COURSE = "struct<code: string, name: string, arabicName: string, type: string, courseDescription: string>"

REGISTRATION = f"""
    registration_id bigint, student_id bigint, recorded_at timestamp_ntz,
    {MARKS_AND_TERM}, student {STUDENT}, course {COURSE}"""

RESPONSE = """
    response_id bigint, source_id bigint, fetched_at timestamp_ntz,
    status int, transport_error string, body string"""

RUBRIC = """
    rubric_version string, departments array<string>,
    department_codes array<struct<code: string, name: string>>,
    questions array<struct<id: string, text: string,
        answers: array<struct<id: string, text: string,
            scores: array<struct<department: string, points: double>>>>>>"""

RUBRIC_DOCUMENT = """
    metadata struct<departments: array<string>>, department_codes map<string, string>,
    questions array<struct<id: string, text: string,
        answers: array<struct<id: string, text: string, scores: map<string, double>>>>>"""

ANSWER = """
    event_id bigint, student_id bigint, rubric_version string, wave int,
    question_id string, answer_id string, answered_at timestamp_ntz"""

DECLARATION = """
    student_id bigint, cohort int, declared_program string, declared_at timestamp_ntz,
    advisor_pick string, satisfaction int, regret boolean"""

REGISTERED_MODEL = (
    "model_name string, registered_at timestamp_ntz, features array<string>"
)

MODEL_SCORE = "student_id bigint, model_name string, label string, probability double"

FEED_ENTRY = "entry_id bigint, scraped_at timestamp_ntz, code string, name string, results string"

LISTING = """
    id string, course_code string, course_name string, source string, title string, url string,
    description string, rating double, reviews int, price double, score double,
    last_updated timestamp_ntz"""

# Schemas by warehouse table name. ``grade_sheets`` is omitted because its columns depend on the data.
TABLES = {
    "course_catalog": CATALOG,
    "declarations": DECLARATION,
    "listing_feed": FEED_ENTRY,
    "model_registry": REGISTERED_MODEL,
    "model_scores": MODEL_SCORE,
    "online_courses": LISTING,
    "portal_responses": RESPONSE,
    "questionnaire_answers": ANSWER,
    "registrations": REGISTRATION,
    "rubrics": RUBRIC,
    "transcripts": TRANSCRIPT,
}
