"""Dataset schemas as DDL strings, and the accepted values of their categorical columns."""

EVENTS = """
    event_id string, event_type string, actor_login string, repo_name string, repo_owner string,
    created_at timestamp, event_date date, payload string, public boolean, loaded_at timestamp"""

# Flattened records before loading: the EVENTS columns, with dates and timestamps as unvalidated strings.
FLAT_RECORDS = """
    event_id string, event_type string, actor_login string, repo_name string, repo_owner string,
    created_at string, event_date string, payload string, public boolean, loaded_at string"""

ARCHIVE_LINES = "line_id bigint, file_name string, line_text string"

ARCHIVE_FILES = "file_name string, published_at timestamp"

RULES = "rule_id bigint, match_kind string, match_text string, actor_type string, is_ai boolean"

DAILY_STATS = """
    stats_date date, event_type string, total_events bigint, unique_actors bigint,
    unique_repos bigint, unique_owners bigint, first_event_at timestamp, last_event_at timestamp,
    business_hours_events bigint, off_hours_events bigint, weekend_events bigint,
    weekday_events bigint, public_events bigint, private_events bigint, total_daily_events bigint,
    total_unique_actors bigint, total_unique_repos bigint, event_type_diversity bigint,
    event_type_share double, actor_concentration double, business_hours_ratio double,
    weekend_ratio double"""

REPO_HEALTH = """
    snapshot_date date, repo_owner string, repo_name string, repo_full_name string,
    total_events bigint, push_events bigint, pr_events bigint, comment_events bigint,
    watch_events bigint, fork_events bigint, total_contributor_activity bigint,
    days_with_pushes bigint, avg_daily_events double, event_volatility double,
    peak_daily_events bigint, activity_score bigint, diversity_score double,
    consistency_score double, overall_health_score double, health_status string"""

AI_AGENT_STATS = """
    stats_date date, actor_type string, total_events bigint, unique_agents bigint,
    repos_touched bigint, push_events bigint, pr_events bigint, comment_events bigint,
    star_events bigint, fork_events bigint, avg_activity_hour double, push_ratio double,
    pr_ratio double"""

# Event types with dedicated mart columns. Other types are still included in totals.
PUSH = "PushEvent"
PULL_REQUEST = "PullRequestEvent"
COMMENT = "IssueCommentEvent"
WATCH = "WatchEvent"
FORK = "ForkEvent"
NAMED_EVENT_TYPES = (PUSH, PULL_REQUEST, COMMENT, WATCH, FORK)

HEALTH_STATUSES = ("Healthy", "Moderate", "At Risk", "Critical")


def column_names(schema: str) -> list[str]:
    """Return the column names of one of this module's flat DDL schemas."""
    return [column.split()[0] for column in schema.split(",")]


EVENT_COLUMNS = column_names(EVENTS)
REQUIRED_COLUMNS = [name for name in EVENT_COLUMNS if name != "payload"]
EVENT_KEY = ["event_date", "event_id"]
