"""Column names and declared schemas of the crowdfunding tables."""

KEY = "project_id"
LABEL = "final_status"
TEXT = "text"

FAILED, SUCCEEDED = 0, 1
VALID_LABELS = (FAILED, SUCCEEDED)

# The columns of a campaign export, in file order.
EXPORT_COLUMNS = (
    "project_id",
    "creator_id",
    "name",
    "description",
    "goal",
    "keywords",
    "disable_communication",
    "country",
    "currency",
    "deadline",
    "state_changed_at",
    "created_at",
    "launched_at",
    "backers_count",
    "final_status",
)
ID_COLUMNS = EXPORT_COLUMNS[:2]
RAW_COLUMNS = EXPORT_COLUMNS[2:]

# Integers exported as strings. The four timestamps are Unix epoch seconds.
INTEGER_COLUMNS = (
    "goal",
    "deadline",
    "state_changed_at",
    "created_at",
    "launched_at",
    "backers_count",
    "final_status",
)
TEXT_COLUMNS = ("name", "description", "keywords")

# Known only after launch, so using them as features would cause label leakage.
LEAKING_COLUMNS = ("backers_count", "state_changed_at")

# Non-text model features in a clean table, in feature vector order.
NUMERIC_FEATURES = ("days_campaign", "hours_prepa", "goal")
CATEGORY_FEATURES = ("country2", "currency2")

# Feature name prefix for each source column, as in "term:album" or "country:GB".
FEATURE_PREFIXES = {"text": "term", "country2": "country", "currency2": "currency"}


def _to_ddl(columns: tuple[str, ...], data_type: str) -> str:
    return ", ".join(f"{column} {data_type}" for column in columns)


_LIVE_COLUMNS = tuple(c for c in RAW_COLUMNS if c not in (*LEAKING_COLUMNS, LABEL))

CSV_SCHEMA = _to_ddl(EXPORT_COLUMNS, "string")
CAMPAIGNS_SCHEMA = f"{_to_ddl(ID_COLUMNS, 'bigint')}, {_to_ddl(RAW_COLUMNS, 'string')}"
LIVE_CAMPAIGNS_SCHEMA = (
    f"{_to_ddl(ID_COLUMNS, 'bigint')}, {_to_ddl(_LIVE_COLUMNS, 'string')}"
)
FEED_SCHEMA = f"snapshot_id bigint, {CAMPAIGNS_SCHEMA}, observed_at timestamp_ltz, received_at timestamp_ltz"
LINES_SCHEMA = "file_id bigint, line_no bigint, line string"
DOCUMENTS_SCHEMA = "text string, lang string"
