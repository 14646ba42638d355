"""Generate a test snapshot with many edge cases. All data, including the malformed text, is synthetic."""

import json
import random
from datetime import timedelta, timezone

from forgepulse.operators.actors import ActorRule
from forgepulse.schemas import NAMED_EVENT_TYPES, REQUIRED_COLUMNS
from tests.building import at, event, line, write_snapshot

RULES = [
    ActorRule(70, "suffix", "[bot]", "Other Bot", False),
    ActorRule(-5, "exact", "helper-fan", "Human", False),
    ActorRule(10, "prefix", "helper", "Copilot", True),
    ActorRule(11, "exact", "helper-2", "Cursor", True),
    ActorRule(20, "exact", "Scribe", "Claude", True),
    ActorRule(21, "exact", "scribe%[bot]", "Claude", True),
    ActorRule(30, "regex", ".*", "Gemini", True),
    ActorRule(40, "suffix", "ü😀", "Unlisted Agent", True),
    ActorRule(50, "exact", "forge-runner[bot]", "CI/CD Bot", False),
    ActorRule(60, "exact", "o'brien\\${x}", "Copilot", False),
]
DRAFT_RULES = [
    ActorRule(1, "prefix", "Scr", "Claude", False),
    ActorRule(2, "suffix", "-2", "Cursor", True),
    ActorRule(3, "prefix", "", "Human", False),
]
LOGINS = [
    *("", "ada", "Ada", "ada ", "İpek", "ÅSA", "robot", "o'brien\\${x}", "menü😀"),
    *("helper", "helper-2", "helper-fan", "Scribe", "scribe%[bot]", "scribe-x[bot]"),
    *("forge-runner[bot]", *[f"user{n}" for n in range(12)]),
]
REPOS = [
    *("", "noslash", "a/", "/b", "a/b", "a/b/c", "A/b", "a/b ", "～/x", "😀/x", "ada"),
    *(
        "orvanta/core",
        "kelmworks/core",
        "Tovrin/WebKnit",
        *[f"org{n % 3}/r{n}" for n in range(25)],
    ),
]
TYPES = [*NAMED_EVENT_TYPES, *NAMED_EVENT_TYPES[:2], "IssuesEvent", "pushevent", ""]
DATES = [
    *(
        "2023-12-31",
        "2024-01-01",
        "2024-01-11",
        "2024-01-12",
        "2024-01-28",
        "2024-02-29",
    ),
    *(
        "2024-03-10",
        "2024-03-11",
        "2024-04-02",
        "2024-04-03",
        "2024-04-09",
        "2024-04-12",
    ),
]
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        17,
        "2024-04-31T10:00:00Z",
        "2024-04-09T24:00:00Z",
        "2024-04-09 10:00:00Z",
    ),
    *(
        "2024-04-09T10:00:00",
        " 2024-04-09T10:00:00Z",
        "2024-04-09T10:00:00Z\n",
        "2024-04-09",
    ),
]
MALFORMED_LINES = [
    "",
    "  ",
    "{bad",
    "[1]",
    "[{}]",
    '"{}"',
    "null",
    "12",
    "{'id': 1}",
    '{"id": 1} {"id": 2}',
]


def _payload(rng, event_type):
    if rng.random() < 0.15:
        return rng.choice(
            [None, "{}", "{cut", "[1, 2]", "null", '"text"', '{"": null, "a.b": 1.5}']
        )
    commits = [
        {
            "sha": rng.choice(["a1", "b2", "", 7, None]),
            "author": {"name": rng.choice(LOGINS)},
        },
        rng.choice([{"sha": "c3"}, {"sha": "a1", "author": None}, None, "a1"]),
    ]
    payloads_by_type = {
        "PushEvent": {"commits": rng.choice([commits, commits, [], None, "none"])},
        "ForkEvent": {"forkee": {"full_name": rng.choice([*REPOS[:30], 5, None])}},
        "PullRequestEvent": {
            "action": rng.choice(["opened", "closed", "closed", "Closed"]),
            "number": rng.choice([1, 1, 2, "2", 2.5, None]),
            "pull_request": {"merged": rng.choice([True, False, "true", 1, None])},
        },
    }
    default_payload = {"body": 'say "hi"\n\\ é😀', "n": [1]}
    return json.dumps(
        payloads_by_type.get(event_type, default_payload), indent=rng.choice([None, 1])
    )


def _fact_events(rng):
    events = []
    for _ in range(2500):
        local_time = at(rng.choice(DATES)) + timedelta(minutes=30 * rng.randrange(48))
        tz = timezone(timedelta(hours=rng.choice([0, 0, 0, -8, 9])))
        created_at = local_time.replace(tzinfo=tz, microsecond=rng.choice([0, 0, 0, 1]))
        event_type = rng.choice(TYPES)
        events.append(
            event(
                rng.choice(["", " ", *range(150)]),
                event_type,
                rng.choice(["Scribe", *rng.sample(LOGINS, 2)]),
                rng.choice(["orvanta/core", *rng.sample(REPOS, 2)]),
                created_at,
                payload=_payload(rng, event_type),
                public=rng.random() < 0.9,
                loaded_at=at(f"{created_at.date()}T12:00")
                + timedelta(days=rng.choice([1, 1, 2, 21])),
            )
        )
    trailing_json_events = [
        {
            **base_event,
            "repo_name": "run/on",
            "payload": f"{base_event['payload']} {{}}",
        }
        for base_event in events[:60]
    ]
    return events + rng.choices(events, k=200) + trailing_json_events


def _archive(rng):
    files = {}
    for name in (
        "06-00",
        "09-7",
        "09-10",
        "09-23",
        "12-03",
        "16-05",
        "16-18",
        "17-1",
        "18-02",
        "20-00",
    ):
        timestamp = f"2024-04-{name[:2]}T{int(name[3:]):02d}:10:00"
        files[f"2024-04-{name}.json.gz"] = [
            line(
                rng.choice([None, "", *range(20), *map(str, range(20))]),
                timestamp + rng.choice(["Z", ".25Z", "-08:00", ".123456+05:30"]),
                without=rng.sample(
                    ["id", "type", "actor", "repo", "payload", "public", *"....."], 1
                ),
                type=rng.choice(TYPES),
                actor=rng.choice(
                    [{"login": rng.choice(LOGINS)}] * 4 + [None, {}, {"Login": "x"}]
                ),
                repo=rng.choice(
                    [{"name": rng.choice(REPOS)}] * 4 + [None, {"name": None}]
                ),
                payload=rng.choice(
                    [None, {}, {"payload": "é😀 ", "x": [1.5, None]}, "text", [1]]
                ),
                public=rng.choice([True, False, None]),
                ID="ignored",
            )
            for _ in range(40)
        ]
    files["2024-04-09-10.json.gz"] += [
        *MALFORMED_LINES,
        f" \t{line(5, '2024-04-09T10:00:00Z')} ",
        "{}",
    ]
    files["2024-04-09-23.json.gz"] += [
        line(6, created_at) for created_at in INVALID_TIMESTAMPS
    ]
    files["2024-04-17-1.json.gz"] += [line(7, None)] * 101
    files["2024-04-18-02.json.gz"] += [line(8, "soon")] * 100 + ["{cut"] * 5
    files["2024-04-22-04.json.gz"] = [line(n, "2024-04-09T04:00:00Z") for n in range(5)]
    file_lines = [(name, text) for name, texts in files.items() for text in texts]
    line_ids = rng.sample(range(-(10**12), 10**12), len(file_lines))
    lines = [
        {"line_id": line_id, "file_name": name, "line_text": text}
        for line_id, (name, text) in zip(line_ids, file_lines, strict=True)
    ]
    listed_files = [*list(files)[:-1], "2024-04-25-9.json.gz", "2024-04-03-00.json.gz"]
    publish_times = ["2024-04-10T00:00", "2024-05-01T06:00", "2024-05-01T06:00:01"]
    return lines, [
        {"file_name": name, "published_at": at(publish_times[index % 3])}
        for index, name in enumerate(listed_files)
    ]


def _transformed(rng):
    def build_record(file_date, **overrides):
        base_event = event(
            rng.randrange(30), rng.choice(TYPES), payload=_payload(rng, "other")
        )
        timestamps = {
            "created_at": f"{file_date}T23:00:00-08:00",
            "loaded_at": "2024-04-11T12:00:00.5+00:00",
        }
        file_name = f"{file_date}-{rng.randrange(3)}.json.gz"
        return {
            **base_event,
            **timestamps,
            "event_date": file_date,
            "file_name": file_name,
            **overrides,
        }

    edge_cases = [
        *[{column: None} for column in REQUIRED_COLUMNS],
        *[
            {"event_date": text}
            for text in ("2024-3-11", "2024-02-30", "2024-03-11 ", "2024-03-10")
        ],
        *[
            {"loaded_at": "2024-04-11T12:00:00"},
            {"created_at": "", "event_id": None},
            {"event_id": ""},
        ],
    ]
    rows = [
        build_record(file_date)
        for file_date in ("2024-03-11", "2024-03-10", "2024-02-13") * 10
    ]
    rows += [build_record("2024-03-11", **overrides) for overrides in edge_cases]
    rows += [build_record("2024-03-10", public=None) for _ in range(101)]
    rows += [build_record("2024-02-13", created_at="x") for _ in range(100)]
    rows += [build_record("2024-02-29", event_date="2024-03-11")]
    return [{"row_id": 7 * index, **row} for index, row in enumerate(rows)]


def write_messy_snapshot(folder, seed=1):
    rng = random.Random(seed)
    lines, listing = _archive(rng)
    return write_snapshot(
        folder,
        fact_events=_fact_events(rng),
        archive_lines=lines,
        archive_files=listing,
        transformed_events=_transformed(rng),
        actor_rules=[rule._asdict() for rule in RULES],
        draft_rules=[rule._asdict() for rule in DRAFT_RULES],
    )
