"""A small forum dataset of edge cases. All posts, names and malformed lines are synthetic."""

import json
import random

from tests.support import make_comment
from threadlens.sources.dumps import LABEL_HEADER
from threadlens.tags import TAGS, tag_columns

# 2017-09-25 UTC. The data covers ten weeks and spans the start of the default test period.
START_TIMESTAMP = 1_506_297_600
SECONDS_PER_DAY = 86_400

WORDS = (
    "good bad not the vote law tax well dont a_b a b Émigré ΟΔΟΣ İl 50/60 😂".split()
)

EDGE_CASE_BODIES = [
    None,
    "",
    " \t\n",
    "?!...",
    "***",
    "[deleted]",
    "sure /s",
    "/s",
    "a/sb",
    "see http://site.example/a",
    "&gt; quoted",
    "/S > fine",
    "https://x.example/a",
    "[good](http://x.example) [bad] (x) [](y)",
    "good bad good\x1cbad　",
    "a_b a b",
    "good " * 900,
    "bad " * 900,
    "=" * 3000 + "x" + "!" * 50,
]

EDGE_CASE_JSON_LINES = [
    "",
    "   ",
    " \r",
    "null",
    "17",
    '"text"',
    "[]",
    "{}",
    '[{"id":"in-array"}]',
    '{"id":null,"score":1}',
    '{"ID":"wrong-case"}',
    '{"id":"cut","body":"never en',
    '{"id":"glued"}{"id":"together"}',
    '{"id":"listed"},{"id":"tail"}]',
    '{"id":"junk"} trailing',
    "{'id':'single-quotes'}",
    "<html>gateway timed out</html>",
    '{"id":"return","body":"good","title":""}\r',
    ' { "id" : 12 , "body" : { "a" : [1, true] }, "title" : [ 1, "x" ], "score" : "7" } ',
    '{"id":"escapes","body":"caf\\u00e9 \\"q\\" \\\\","title":"a\\nb","score":"-3"}',
    '{"id":"hidden-marker","body":"oh \\/s","score":1.0}',
    '{"id":"hidden-quote","body":"\\u0026gt; x","score":"hidden"}',
    '{"id":"big","body":true,"score":99999999999999999999,"created_utc":"9223372036854775807"}',
    '{"id":"","body":"","link_id":"t3","parent_id":"t1_0123456789abc","score":""}',
    '{"id":"no-body","n\\u0061me":"true","flag":false,"nested":{"k":"}"}}',
]

EDGE_CASE_LABEL_LINES = [
    LABEL_HEADER,
    LABEL_HEADER + "\r",
    "",
    "  ",
    "\r",
    "c1,1,0,-1\r",
    '"c2","1","","-1"',
    'c3,"1,0","say ""hi""",x,extra,"more"',
    "c4",
    " c5 , 1 ,,",
    ",1,1,1",
    '"",1',
    '"',
    'c6,"open,to the end',
    'c7,1,"',
    "#c8,back\\slash",
]

RATINGS = ["1", "0", "-1"] * 6 + [
    " 1 ",
    "+1",
    "1.0",
    "-1.0",
    "",
    None,
    "n/a",
    "2",
    "0.5",
    "1,0",
]
FLAIRS = ["Texas", "Ohio", "New York"] * 2 + [
    None,
    "",
    "texas",
    ":Ohio: ",
    "Texas ",
    "Atlantis",
]
TITLES = [
    None,
    "",
    "good law",
    'bad, "tax"\r\nvote',
    "  not good /s ",
    "😂",
    "Ｚ",
    "a\\b",
]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    comments = _generate_comments(rng)
    submissions = _submissions(rng)
    rated_ids = [row["id"] for row in rng.choices(comments, k=400)] + [
        None,
        "C1",
        " c2",
        "ghost",
    ]
    labels = [
        {"input_id": input_id}
        | {f"label{target}": rng.choice(RATINGS) for target in ("dem", "gop", "djt")}
        for input_id in rated_ids
    ]
    terms = [
        "",
        "good",
        "bad",
        "not_good",
        "not_the_law",
        "a_b",
        "οδος",
        "i̇l",
        "😂",
        "a b",
    ]
    label_lines = [
        f"{input_id},{rng.choice('01')},-{rng.choice('01')},0"
        for input_id in rated_ids[:200]
    ]
    return {
        "forum_comments": comments,
        "comment_recrawls": _generate_recrawls(rng, comments),
        "submissions": submissions,
        "hand_labels": labels + labels[:10],
        "label_ratings": [
            labels[i]
            | {"input_id": rated_ids[-1 - i % 41], "rated_utc": i % 3 or None}
            | {"rating_id": i, "rater_id": i % 7 or None}
            for i in [*range(len(labels)), 1, 2]
        ],
        "comment_lines": _make_raw_line_rows(
            [*map(json.dumps, comments), *EDGE_CASE_JSON_LINES * 2]
        ),
        "submission_lines": _make_raw_line_rows(
            [*map(json.dumps, submissions), *EDGE_CASE_JSON_LINES]
        ),
        "label_lines": _make_raw_line_rows(EDGE_CASE_LABEL_LINES + label_lines),
        "term_weights": [
            {"term": term}
            | {name: rng.randint(-6, 12) / 8 for name in tag_columns("weight")}
            for term in terms
        ],
        "tag_intercepts": [{"tag": tag.name, "intercept": -2.0} for tag in TAGS[1:]]
        + [{"tag": "other", "intercept": 9.0}],
        "state_names": [
            {"state_name": name} for name in ("Texas", "Ohio", "New York", "Utah")
        ],
        "contractions": [
            {"bare": "dont", "restored": "don't"},
            {"bare": "well", "restored": "dont"},
            {"bare": "tax", "restored": "tax"},
        ],
    }


def _generate_sentence(rng: random.Random) -> str:
    words = rng.choices(WORDS, k=rng.randint(1, 9))
    return " ".join(word + rng.choice([""] * 8 + [",", "!", "**"]) for word in words)


def _generate_comments(rng: random.Random) -> list[dict]:
    """Generate skewed comments, with about a third of them in a single thread.

    Includes a deep reply chain, parent cycles, a one-day volume spike and a week with no activity.
    """
    rows = []
    for i in range(900):
        day = rng.choice([*range(30), *range(40, 70), *[50] * 8])
        thread_id = rng.choice(["hot"] * 12 + [f"s{n}" for n in range(24)])
        parent_id = f"t1_c{rng.randrange(i)}" if i % 3 else f"t3_{thread_id}"
        created_utc = (
            START_TIMESTAMP
            + day * SECONDS_PER_DAY
            + rng.choice([0, 1800, 3601, rng.randrange(SECONDS_PER_DAY)])
        )
        fields = {
            "author": rng.choice(
                [None, "", "[deleted]", "Ann", *[f"u{n}" for n in range(20)]]
            ),
            "author_flair_text": rng.choice(FLAIRS),
            "created_utc": rng.choice([created_utc] * 30 + [None]),
            "score": rng.choice(
                [None, -101, -100, -3, 0, 1, 1, 2, 99, 100, 199, 10**12]
            ),
            "link_id": rng.choice(
                [f"t3_{thread_id}"] * 20 + [None, "t3", "t3_0123456789abc"]
            ),
            "parent_id": f"t1_c{i - 1}" if 700 < i < 850 else parent_id,
            "retrieved_on": created_utc
            + rng.choice([0, 60, 60, SECONDS_PER_DAY, SECONDS_PER_DAY + 1, -1]),
        }
        if day == 50:
            body = "good good bad bad a b"
        else:
            body = (
                EDGE_CASE_BODIES[i // 9 % len(EDGE_CASE_BODIES)]
                if i % 9 == 0
                else _generate_sentence(rng)
            )
        rows.append(make_comment(f"c{i}", body, **fields))
    edge_case_parents = {
        "self": "t1_self",
        "loop1": "t1_loop2",
        "loop2": "t1_loop3",
        "loop3": "t1_loop1",
        "below-loop": "t1_loop2",
        "orphan": "t1_missing",
        "orphan-reply": "t1_orphan",
        "no-parent": None,
        "malformed": "c1",
        "long-parent": "t1_orphan-reply",
        "": "t3_hot",
        "answers-empty-id": "t1_",
    }
    rows += [
        make_comment(
            comment_id, "good", parent_id=parent_id, created_utc=START_TIMESTAMP
        )
        for comment_id, parent_id in edge_case_parents.items()
    ]
    updated_rows = [
        row
        | {
            "body": _generate_sentence(rng),
            "retrieved_on": row["retrieved_on"] + 200 * SECONDS_PER_DAY,
        }
        for row in rng.sample(rows, 40)
    ]
    return rows + updated_rows + rng.sample(rows, 20) + [rows[1]] * 12


def _generate_recrawls(rng: random.Random, comments: list[dict]) -> list[dict]:
    rows = [
        make_comment("new", "good"),
        make_comment("new", "bad", retrieved_on=0),
        make_comment("gone", None),
    ]
    for offset, row in enumerate(rng.choices(comments, k=200), start=1):
        changes = {
            "body": rng.choice(
                [row["body"], row["body"], None, "now /s", _generate_sentence(rng)]
            ),
            "score": rng.choice([None, 5]),
            "retrieved_on": row["retrieved_on"] + rng.choice([offset, offset, -offset]),
        }
        rows.append(rng.choice([row, row | changes, row | changes]))
    return rows + rows[:20]


def _submissions(rng: random.Random) -> list[dict]:
    submission_ids = [
        "hot",
        "hot",
        "",
        "0123456789",
        "silent",
        *[f"s{n % 20}" for n in range(28)],
    ]
    return [
        {
            "id": submission_id,
            "title": rng.choice(TITLES),
            "score": rng.choice([None, 0, 5, 5, 900]),
            "created_utc": rng.choice(
                [None, START_TIMESTAMP, START_TIMESTAMP + 50 * SECONDS_PER_DAY - 1]
            ),
            "link_host": rng.choice(
                [None, "", "WWW.News.example", "news.example", "www.www.x"]
            ),
        }
        for submission_id in submission_ids
    ]


def _make_raw_line_rows(lines: list[str]) -> list[dict]:
    return [
        {"line_id": 2 * i, "file_name": f"part {i % 3}:a.txt", "raw_line": line}
        for i, line in enumerate(lines)
    ]
