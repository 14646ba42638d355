"""Catalog column descriptions for the fact table and the models."""

EVENTS = {
    "event_id": "The source's id of the event. It is empty if there was none, and it can repeat.",
    "event_type": "What happened, such as PushEvent. The set of types is open.",
    "actor_login": "The account that acted, or empty if unknown.",
    "repo_name": "The repository, usually as owner/name, or empty if unknown.",
    "repo_owner": "The repository's owner as stored by the load; empty if its name has no slash.",
    "created_at": "The instant at which the event happened.",
    "event_date": "The date that the source wrote, which can differ from the UTC date. Always filter on it.",
    "payload": "The event's details as JSON text. Its keys depend on the type.",
    "public": "Whether anyone can see the event.",
    "loaded_at": "The instant at which this copy of the event was loaded.",
}

STAGE_EVENTS = {
    **EVENTS,
    "event_id": "The source's id of the event. It is never empty here, but it can repeat.",
    "actor_login_lower": "The login in lower case.",
    "repo_owner_parsed": "The repository's name up to its first slash, or all of it without one.",
    "repo_name_parsed": "The second segment of the repository's name, or null without a slash.",
    "event_week": "The Sunday on or before the event's date.",
    "event_month": "The first day of the month of the event's date.",
    "event_hour": "The UTC hour in which the event happened, 0 to 23.",
    "day_of_week": "The UTC weekday on which the event happened, 1 for Sunday to 7 for Saturday.",
    "is_valid_event": "Whether the event has an id.",
    "is_valid_actor": "Whether the acting account is known.",
    "is_valid_repo": "Whether the repository is known.",
    "is_ai_agent": "Whether the first matching actor rule marks the account as an AI coding agent.",
    "actor_type": "The label of the first matching actor rule, or Human.",
}

DAILY_STATS = {
    "stats_date": "The date of the events.",
    "event_type": "The type of the events that this row counts.",
    "total_events": "Events of this type on the date, repeats included.",
    "unique_actors": "Different accounts behind the events of this type.",
    "unique_repos": "Different repositories with events of this type.",
    "unique_owners": "Different repository owners with events of this type.",
    "first_event_at": "When the earliest event of this type happened.",
    "last_event_at": "When the latest event of this type happened.",
    "business_hours_events": "Events from 09:00 to 17:59 UTC, on any weekday.",
    "off_hours_events": "Events outside business hours.",
    "weekend_events": "Events on a Saturday or Sunday in UTC.",
    "weekday_events": "Events from Monday to Friday in UTC.",
    "public_events": "Events that anyone can see.",
    "private_events": "Events that are not public.",
    "total_daily_events": "Events of all types on the date. It repeats in each row of the date.",
    "total_unique_actors": "Different accounts on the date, across all types.",
    "total_unique_repos": "Different repositories on the date, across all types.",
    "event_type_diversity": "Different event types on the date.",
    "event_type_share": "This type's share of the date's events, 0 to 1.",
    "actor_concentration": "The share of the date's accounts that have an event of this type, 0 to 1.",
    "business_hours_ratio": "The share of this type's events in business hours, 0 to 1.",
    "weekend_ratio": "The share of this type's events on a weekend, 0 to 1.",
}

_EVENT_COUNT_DESCRIPTIONS = {
    "push_events": "Pushes among the events.",
    "pr_events": "Pull request events among the events.",
    "comment_events": "Issue comments among the events.",
    "fork_events": "Forks among the events.",
}

REPO_HEALTH = {
    "snapshot_date": "The date whose events are scored.",
    "repo_owner": "The first segment of the repository's name.",
    "repo_name": "The repository's short name, without its owner.",
    "repo_full_name": "The owner and the short name, joined by a slash.",
    "total_events": "The repository's events on the date, repeats included.",
    **_EVENT_COUNT_DESCRIPTIONS,
    "watch_events": "Stars among the events.",
    "total_contributor_activity": "Different accounts, counted once for each event type that they have.",
    "days_with_pushes": "1 if the date has a push, else 0.",
    "avg_daily_events": "The mean number of events of the types present on the date.",
    "event_volatility": "The sample standard deviation of those numbers; null with a single type.",
    "peak_daily_events": "The number of events of the date's most common type.",
    "activity_score": "0 to 100 in steps of 20, by the number of events.",
    "diversity_score": "20 for each of five named event types; 0 without a push, pull request or comment.",
    "consistency_score": "100 less the volatility as a percentage of the mean, at least 0; null with one type.",
    "overall_health_score": "40% activity, 30% diversity and 30% consistency; null with a single type.",
    "health_status": "Healthy from a score of 80, Moderate from 50, At Risk from 20, else Critical.",
}

AI_AGENT_STATS = {
    "stats_date": "The date of the events.",
    "actor_type": "The AI coding agent, by the label of its actor rules.",
    "total_events": "The agent's events on the date, repeats included.",
    "unique_agents": "Different accounts under which the agent acted.",
    "repos_touched": "Different repositories in which the agent acted.",
    **_EVENT_COUNT_DESCRIPTIONS,
    "star_events": "Stars among the events.",
    "avg_activity_hour": "The plain mean of the events' UTC hours.",
    "push_ratio": "The share of pushes in the agent's events, 0 to 1.",
    "pr_ratio": "The share of pull request events in the agent's events, 0 to 1.",
}

AI_RATIO_TIMELINE = {
    "event_date": "The date of the events.",
    "total_events": "All events with an id on the date, repeats included.",
    "ai_events": "Events by AI coding agents.",
    "human_events": "All other events, those of other bots included.",
    "ai_percentage": "AI events as a percentage of all events, to two decimals.",
    "copilot_events": "Events by Copilot.",
    "claude_events": "Events by Claude.",
    "cursor_events": "Events by Cursor.",
    "coderabbit_events": "Events by CodeRabbit.",
    "lovable_events": "Events by Lovable.",
    "dependabot_events": "Events by bots that update dependencies.",
    "cicd_events": "Events by build and deployment bots.",
    "other_bot_events": "Events by bots that no specific rule lists.",
    "human_only_events": "Events by accounts of the actor type Human.",
}
