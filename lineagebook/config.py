"""Domain constants for school-inspection releases.

Everything school-specific (sheet names, column aliases, exclusions, link rule words,
URL rules) lives here so that the operators themselves stay generic. The values must
match the published release conventions exactly, so they are stated as plain text.
"""

from __future__ import annotations

# Names of the worksheets that hold monthly school-level data (exact, case-sensitive).
MONTHLY_SHEET_NAMES = (
    "School level data",
    "Most recent inspections",
    "Most recent Inspections",
    "Latest Inspections",
    "Latest inspections",
)

# Name of the worksheet of the consolidated 2005-2015 historical workbook.
HISTORICAL_SHEET_NAME = "2005-2015 Inspections"

# Row layout of a data sheet: a title row, then the header row, then data rows.
HEADER_ROW = 2
FIRST_DATA_ROW = 3

# Cell texts that mean "no value" in monthly sheets (blank cells are always null).
MONTHLY_NULL_TOKENS = ("NULL", "NA")

# Clean column names containing any of these substrings are descriptive or obsolete.
EXCLUDED_NAME_PARTS = ("previous", "short", "section_8")

# Exact clean column names that are descriptive or obsolete and never ingested.
EXCLUDED_NAMES = (
    "web_link", "school_name",
    "type_of_education", "admissions_policy",
    "sixth_form", "faith_denomination", "region",
    "local_authority", "parliamentary_constituency", "postcode",
    "the_income_deprivation_affecting_children_index_idaci_quintile",
    "the_quntile_for_income_deprivation_affecting_children_index_idaci",
    "the_income_deprivation_affecting_children_index_idaci",
    "total_pupils", "school_open_date", "designated_religious_character",
    "religious_ethos", "issue_details", "the_income_deprivation_affecting_children_index_idaci_2010_quintile",
    "does_the_latest_full_inspection_relate_to_the_urn_of_the_current_school",
    "x47", "issue", "total_number_of_pupils", "x71", "number_of_other_section_8_inspections_since_last_full_inspection",
    "faith_grouping", "event_type_grouping", "inspection_start_date", "inspection_type_grouping",
    "school_name_at_time_of_latest_full_inspection", "school_type_at_time_of_latest_full_inspection",
    "x_1",
)

# Alias rules for monthly column names, first match wins: canonical name -> source names.
# A name matched by none of these is kept only when every monthly data sheet carries it.
COLUMN_ALIASES = (
    ("inspection_id", ("inspection_number_of_latest_full_inspection",)),
    ("inspection_date", ("inspection_end_date", "inspection_date")),
    ("category", ("category_of_concern", "category")),
    ("outcomes_for_children_and_learners", ("outcomes_for_pupils", "outcomes_for_children_and_learners")),
    ("x16_to_19_study_programmes_where_applicable", (
        "sixth_form_provision_where_applicable",
        "x16_19_study_programmes_where_applicable",
        "x16_to_19_study_programmes",
        "x16_to_19_study_programmes_where_applicable",
    )),
    ("publication_date", ("publication_date",)),
    ("is_safeguarding_effective", ("is_safeguarding_effective", "safeguarding_is_effective")),
    ("urn_at_time_of_latest_full_inspection", ("urn_at_time_of_latest_full_inspection",)),
    ("laestab_at_time_of_latest_full_inspection", ("laestab_at_time_of_latest_full_inspection",)),
    ("personal_development_behaviour_and_welfare", ("personal_development_behaviour_and_welfare",)),
    ("quality_of_teaching_learning_and_assessment", ("quality_of_teaching_learning_and_assessment",)),
    ("quality_of_education", ("quality_of_education",)),
    ("personal_development", ("personal_development",)),
    ("behaviour_and_attitudes", ("behaviour_and_attitudes",)),
)

# Historical workbook column -> canonical column. Columns not listed here are not ingested.
HISTORICAL_COLUMNS = (
    ("urn", "urn"),
    ("laestab", "laestab"),
    ("inspection_number", "inspection_id"),
    ("inspection_type", "inspection_type"),
    ("inspection_end_date", "inspection_date"),
    ("first_published_date", "publication_date"),
    ("overall_effectiveness", "overall_effectiveness"),
    ("category", "category"),
    ("sixth_form_provision", "x16_to_19_study_programmes_where_applicable"),
    ("early_years_provision", "early_years_provision_where_applicable"),
    ("how_well_do_pupils_achieve", "outcomes_for_children_and_learners"),
    ("quality_of_teaching", "quality_of_teaching_learning_and_assessment"),
    ("behaviour_and_safety_of_pupils", "personal_development_behaviour_and_welfare"),
    ("leadership_and_management", "effectiveness_of_leadership_and_management"),
)

# The six scored grades whose sum ranks repeated rows (lower is better).
SCORED_GRADES = (
    "quality_of_education",
    "personal_development",
    "behaviour_and_attitudes",
    "outcomes_for_children_and_learners",
    "quality_of_teaching_learning_and_assessment",
    "personal_development_behaviour_and_welfare",
)

# The nine sub-grades in which 0 means "not applicable" and is recoded to 9.
SUB_GRADES = (
    "x16_to_19_study_programmes_where_applicable",
    "early_years_provision_where_applicable",
    "outcomes_for_children_and_learners",
    "quality_of_teaching_learning_and_assessment",
    "personal_development_behaviour_and_welfare",
    "effectiveness_of_leadership_and_management",
    "quality_of_education",
    "personal_development",
    "behaviour_and_attitudes",
)

NOT_APPLICABLE_GRADE = 9
NOT_APPLICABLE_TEXT = "9"

# Canonical release columns with their Spark SQL types, in output order.
RELEASE_COLUMNS = (
    ("urn", "bigint"),
    ("laestab", "bigint"),
    ("inspection_id", "string"),
    ("inspection_type", "string"),
    ("inspection_date", "date"),
    ("publication_date", "date"),
    ("overall_effectiveness", "int"),
    ("category", "string"),
    ("x16_to_19_study_programmes_where_applicable", "int"),
    ("early_years_provision_where_applicable", "int"),
    ("outcomes_for_children_and_learners", "int"),
    ("quality_of_teaching_learning_and_assessment", "int"),
    ("personal_development_behaviour_and_welfare", "int"),
    ("effectiveness_of_leadership_and_management", "int"),
    ("is_safeguarding_effective", "string"),
    ("quality_of_education", "int"),
    ("personal_development", "int"),
    ("behaviour_and_attitudes", "int"),
    ("urn_at_time_of_latest_full_inspection", "bigint"),
    ("laestab_at_time_of_latest_full_inspection", "bigint"),
)

# Clean inspection columns: release columns with the at-time identifiers renamed.
AT_TIME_RENAMES = (
    ("urn_at_time_of_latest_full_inspection", "urn_at_time_of_inspection"),
    ("laestab_at_time_of_latest_full_inspection", "laestab_at_time_of_inspection"),
)

# Inspection id prefix, and the text used for a missing historical inspection number.
INSPECTION_ID_PREFIX = "ITS"
MISSING_NUMBER_TEXT = "NA"

# Two inspection type labels that some releases print without their final full stop.
LABELS_MISSING_FULL_STOP = (
    "Non Exempt School Inspection following a request from provider for inspection",
    "Exempt School Inspection following a request from provider for inspection",
)

# Day serials in workbooks count from this date.
SERIAL_DATE_EPOCH = "1899-12-30"

# Release file rule: asset prefix, suffix, minimum attachment id, allowed early files, denied file.
ATTACHMENT_PREFIX = "https://files.example.org/uploads/attachment/"
RELEASE_SUFFIX = ".xlsx"
MIN_ATTACHMENT_ID = 522543
ALLOWED_ATTACHMENT_IDS = (507165, 507161, 518183)
DENIED_ATTACHMENT_IDS = (920755,)

# Link rules.
SUCCESSOR_MARK = "Succ"
PREDECESSOR_MARK = "Pred"
STATUS_OPEN = "Open"
STATUS_PROPOSED = "Proposed to open"
AMALGAMATION_DAYS = 365
EXCLUDED_LINK_WORDS = ("amal", "merg", "split")
AMALGAMATION_REASON_CODE = 1
PRIMARY_PHASE = "Primary"
# Age-range rule: a primary whose top age rises past 9, or whose bottom age drops below 7.
JUNIOR_TOP_AGE = 9
INFANT_BOTTOM_AGE = 7
# Name-merge rule word lists (case ignored); "middle" and "primary" are whole words.
LOWER_SCHOOL_WORDS = ("infant", "first", "lower")
UPPER_SCHOOL_WORDS = ("junior", "upper")
UPPER_SCHOOL_WHOLE_WORDS = ("middle",)
FULL_PRIMARY_WORD = "primary"
NEW_NAME_FORBIDDEN_WORDS = ("infant", "first", "junior")

# Release label format: inspections_up_to_<full lower-case month>_<yyyy>.
RELEASE_LABEL_PREFIX = "inspections_up_to_"
