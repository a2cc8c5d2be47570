"""A small edge-case dataset for the tests. All posts, accounts and lines are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Twenty minutes before midnight in Seoul, on the weekend North America starts daylight saving time.
START = datetime(2024, 3, 9, 14, 40)

TIMESTAMP = pa.timestamp("us", "UTC")
TEXT, LONG = pa.string(), pa.int64()
ATTRIBUTES = pa.map_(TEXT, TEXT)
TOKEN_STRUCT = pa.struct({"token": TEXT, "tag": TEXT, "entity": TEXT})
TABLE_SCHEMAS = {
    "post_messages": {
        "delivery_id": LONG,
        "message_id": LONG,
        "account_id": LONG,
        "publish_time": TIMESTAMP,
        "receive_time": TIMESTAMP,
        "attributes": ATTRIBUTES,
        "value": TEXT,
    },
    "line_messages": {
        "message_id": LONG,
        "publish_time": TIMESTAMP,
        "attributes": ATTRIBUTES,
        "value": TEXT,
    },
    "text_lines": {
        "line_id": LONG,
        "file_path": TEXT,
        "line_no": LONG,
        "written_at": TIMESTAMP,
        "value": TEXT,
    },
    "documents": {"doc_id": LONG, "text": TEXT},
    "tag_lexicon": {"term": TEXT, "tag": TEXT},
    "sentiment_lexicon": {"term": TEXT, "weight": pa.int32()},
    "gazetteer": {"phrase": TEXT, "name": TEXT, "type": TEXT},
    "lexicon_edits": {
        "edit_id": LONG,
        "edited_at": TIMESTAMP,
        "term": TEXT,
        "tag": TEXT,
    },
    "filter_patterns": {"pattern_id": LONG, "pattern": TEXT},
    "tagged_sentences": {
        "sentence_id": LONG,
        "lang": TEXT,
        "tokens": pa.list_(TOKEN_STRUCT),
    },
    "rated_texts": {"text_id": LONG, "lang": TEXT, "text": TEXT, "rating": pa.int32()},
}

TEXT_FRAGMENTS = [
    *"tea Tea TEA phone phone café Café good Good bad calm joyful famous useless the in".split(),
    *"quickly walking 42 ４２ , ! # #tag #Tag x#y #a#b ##c 𝐀#no #ΟΔΟΣ İstanbul ΟΔΟΣ".split(),
    *"http://x.test/a?b HTTP://X httpd HTTPD httpish o'er 'tis rock'n'roll both 東京へ".split(),
    *":) :( 🔺 ☕☕ 👍🏽 👩\u200d🔧 e\u0301 \u00a0 \x0c Flourish stomach stomachs".split(
        " "
    ),
    "New York",
    "new\nyork city",
    "York",
    "New",
    "Old Town",
]
SEPARATORS = [" ", " ", " ", " ", "  ", "\t", "\r\n", ""]

INVALID_POSTS = [
    None,
    "",
    " \t\r\n",
    "\x0c",
    "null",
    "<html>",
    '{"text":"a"',
    '{"text":"a"}',
    '{"text":5,"lang":"en"}',
    '{"text":"a","lang":null}',
    '{"Text":"a","lang":"en"}',
    '{"text":"a","user":{"lang":"ja"}}',
    '{"text":"a","lang":"en",}',
    '{"text":"a","text":"b","lang":"en"}',
    '{"text":"a","lang":"en","user":{"id":1,"id":2}}',
    '[{"text":"a","lang":"en"}]',
    "{'text':'a','lang':'en'}",
    '{"limit":{"track":7}}',
    '{"delete":{"status":{"id_str":"3"}}}',
    '{"delete":{"status":{"id_str":"170"}}}',
    '{"delete":{"status":{"id_str":4}}}',
]

CREATED_AT = [
    "Sat Mar 09 14:57:54 +0000 2024",
    "Mon Mar 10 00:10:00 +0900 2024",
    "Sat Mar 09 17:30:00 +0000 2024",
    "Fri Feb 30 14:57:54 +0000 2024",
    "Sat Mar 09 14:57",
    1709996274000,
    None,
]

TAG_LEXICON = [
    ("good", "ADJ"),
    ("good", "ADJ"),
    ("bad", "ADJ"),
    ("bad", None),
    ("calm", "ADJ"),
    ("httpish", "ADJ"),
    ("#", "NOUN"),
    ("the", "DET"),
    ("in", "ADP"),
    ("both", "DET"),
    ("both", "ADJ"),
    ("Tea", "VERB"),
    (" phone", "VERB"),
    ("", "NOUN"),
    (None, "NOUN"),
]
SENTIMENT_LEXICON = [
    ("good", 50),
    ("good", 50),
    ("bad", -100),
    ("the", 0),
    ("both", 10),
    ("both", -10),
    ("tea", None),
    ("☕", 20),
    (None, 5),
]
GAZETTEER = [
    ("new york", "New York", "LOCATION"),
    ("new york", "New York", "LOCATION"),
    ("new york city", "New York", "LOCATION"),
    ("york", "York", "LOCATION"),
    ("york city", "York", "ORGANIZATION"),
    ("café", "Café", "ORGANIZATION"),
    ("old town", "Old Town", "LOCATION"),
    ("old town", "Old Town", "EVENT"),
    ("tea", None, "OTHER"),
    ("new  york", "Spaced", "OTHER"),
    ("phone ", "Untrimmed", "OTHER"),
    ("", "Nothing", "OTHER"),
]
LEXICON_EDITS = [
    (1, START, "tea", "ADJ"),
    (1, START, "tea", "ADJ"),
    (2, START, "calm", "NOUN"),
    (3, START, "calm", None),
    (5, START, "both", "ADJ"),
    (4, START + timedelta(days=1), "both", "VERB"),
    (6, START, "unlisted", None),
]
PATTERNS = ["Flourish|stomach", "(?i)tea", ".*", "", " tea", None, "(unclosed", ".*"]


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def post_json(text: str, **fields: object) -> str:
    return json.dumps({"text": text, "lang": "en", **fields})


def _random_text(rng: random.Random, fragment_limit: int = 12) -> str:
    count = rng.randrange(fragment_limit)
    return "".join(
        rng.choice(SEPARATORS) + rng.choice(TEXT_FRAGMENTS) for _ in range(count)
    )


def _generate_post_payloads(rng: random.Random) -> list[str | None]:
    payloads = [
        post_json(
            _random_text(rng),
            lang=rng.choice(["en", "en", "EN", "ja", ""]),
            id_str=str(rng.randrange(200)),
            in_reply_to_status_id_str=rng.choice([None, 7, str(rng.randrange(220))]),
            created_at=rng.choice(CREATED_AT),
            user={
                "screen_name": rng.choice(["someone", 5, None]),
                "followers_count": rng.choice([3, -1, 2**63, 2.5, "4"]),
            },
        )
        for _ in range(260)
    ]
    replies = [(f"c{n}", f"c{n - 1}") for n in range(11)]
    replies += [("x", "y"), ("y", "x"), ("under", "x"), ("self", "self")]
    payloads += [
        post_json("good", id_str=post_id, in_reply_to_status_id_str=parent_id)
        for post_id, parent_id in replies
    ]

    rare_words = [f"w{index}" for index in range(90)]
    payloads += [
        post_json(" ".join(rare_words[start : start + 60])) for start in (0, 15, 30)
    ]
    payloads += [
        post_json("w1 w2 w20"),
        post_json("w1 w2 w89"),
        post_json("w20 w21 w70"),
    ]
    payloads += [
        post_json("tea") + " trailing {",
        post_json("lonesomeful unseenable"),
        post_json(""),
    ]
    return payloads + INVALID_POSTS


def deliveries() -> list[tuple]:
    """Return the ``post_messages`` rows, including redeliveries, sorted by receive time."""
    rng = random.Random(1)
    base_offsets = [
        0,
        29.999,
        30,
        120,
        240,
        360.001,
        1199.999,
        1200,
        1800,
        2400,
        2410,
        3000,
        6000,
        6500,
    ]
    rows = []
    for message_id, payload in enumerate(_generate_post_payloads(rng)):
        publish_offset = rng.choice(base_offsets) + rng.choice(
            [0, 0, rng.randrange(200)]
        )
        account_id = rng.choice([None, 1, 1, 2, 3, -4])
        attributes = rng.choice([None, {}, {"collector": "a"}, {"collector": None}])
        for _ in range(rng.choice([1, 1, 1, 1, 2])):
            receive_time = at(
                publish_offset + rng.choice([0, 0.5, 10, 10.001, 40, 900, -2])
            )
            row = (
                len(rows),
                message_id,
                account_id,
                at(publish_offset),
                receive_time,
                attributes,
                payload,
            )
            rows.append(row)
    return sorted(rows, key=lambda row: row[4])


def text_lines() -> list[tuple]:
    rng = random.Random(2)
    rows = [
        (0, "wordless", 1, None, "\u00a0"),
        (1, "old.txt", 1, datetime(1969, 7, 20), "moon"),
    ]
    for line_id in range(2, 200):
        value = rng.choice(
            [_random_text(rng, 5), _random_text(rng, 3), _random_text(rng), "", " \t"]
        )
        written_at = rng.choice([None, at(59.9999), at(60), at(rng.randrange(5000))])
        path = rng.choice(["a/big.log", "a/big.log", "b c.txt", "B C.txt"])
        rows.append(
            (line_id, path, rng.randrange(80), written_at, " ".join(value.splitlines()))
        )
    return rows


def line_messages() -> list[tuple]:
    rng = random.Random(3)
    event_times = [
        "1709995260000",
        "1709995260",
        "-1",
        " 1709995260000",
        "17099952600000",
        "n/a",
        None,
    ]
    rows = []
    for line_id, *_, value in text_lines()[5:]:
        attributes = rng.choice([None, {}, {"event_ms": rng.choice(event_times)}])
        row = (
            line_id,
            at(rng.randrange(5000)),
            attributes,
            rng.choice([value] * 9 + [None]),
        )
        rows += [row] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def _generate_sentences(rng: random.Random) -> list[tuple]:
    def random_token() -> dict | None:
        token = rng.choice([*TEXT_FRAGMENTS, "", None])
        tag = rng.choice(["NOUN", "ADJ", "PUNCT", None])
        entity = rng.choice(["O", "O", "B-PERSON", "I-PERSON", "I-EVENT", None])
        return rng.choice([{"token": token, "tag": tag, "entity": entity}] * 9 + [None])

    token_lists = [None, [], *([random_token() for _ in range(8)] for _ in range(40))]
    return [
        (sentence_id, rng.choice(["en", "ja", None]), tokens)
        for sentence_id, tokens in enumerate(token_lists)
    ]


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    records = [dict(zip(TABLE_SCHEMAS[table], row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[table])), path)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table as Parquet and return the directory. Unspecified tables are empty."""
    for name in TABLE_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(4)
    texts = [
        None,
        "",
        " \n",
        _random_text(rng, 3000),
        *(_random_text(rng, 40) for _ in range(30)),
    ]
    return write_tables(
        data_dir,
        post_messages=deliveries(),
        line_messages=line_messages(),
        text_lines=text_lines(),
        documents=list(enumerate(texts)),
        tag_lexicon=TAG_LEXICON,
        sentiment_lexicon=SENTIMENT_LEXICON,
        gazetteer=GAZETTEER,
        lexicon_edits=LEXICON_EDITS,
        filter_patterns=list(enumerate(PATTERNS)),
        tagged_sentences=_generate_sentences(rng),
        rated_texts=[
            (
                text_id,
                rng.choice(["en", None]),
                text,
                rng.choice([-1, 0, 1, 1, 7, None]),
            )
            for text_id, text in enumerate(texts * 2)
        ],
    )
