"""Edge-case input tables. All content, including corrupt bytes and messages, is synthetic test data."""

import random
from datetime import datetime, timedelta

CUTOFF_TIME = datetime(2025, 3, 1)
BEFORE_CUTOFF = CUTOFF_TIME - timedelta(microseconds=1)

WORDS = (
    "the of has We A x 7 42 fox foxes running runner ponies ties dying sky generously relational "
    "mill mills wheel river stone don't miller's cannot (brook) élan 霧燈 🌀 Ｚ ... , . ``"
).split()

TEXTS = [
    None,
    "",
    " \t\u00a0\u3000",
    "?!...",
    "\ufeffStarts with a mark.",
    "Two\nlines and a return\r",
    "\n",
    "She said \"don't pay 3,000.50,\" (twice)... 'Tis Gonna d'ye CANNOT.",
    "e\u0301lan élan\u2028next\x85line «y» “quoted.” a--b",
    "mill " * 700 + "wheel",
    *["The same line again."] * 11,
]

SEARCH_TOKEN_LISTS = [
    None,
    [],
    [None, "absent"],
    ["fox"],
    ["fox"],
    ["", "mill", "mill"],
    WORDS,
]

PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "42",
    '"text"',
    '[{"a": 1}]',
    "{}",
    ' {"a": 1, "b": null}\t\n',
    '{"a": 1}{"a": 1}',
    '{"a": 1}, {"a": 1}',
    '{"a": 1}] 2',
    '{"a": 1}} 2',
    '{"a": 1} x',
    '{"a": 1,}',
    "{'a': 1}",
    "{a: 1}",
    '{"a": 1',
    '{"a": 01}',
    '{"a": +1}',
    '{"a": NaN}',
    '{"a": "71"}',
    '{"a": ""}',
    '{"a": 1.0}',
    '{"a": 1e2}',
    '{"a": true}',
    '{"a": [1], "b": 2}',
    '{"a": {"x": 1, "x": "2"}}',
    '{"a": 2147483647, "b": -2147483648}',
    '{"a": 2147483648}',
    '{"a": 100000000000000000000}',
    '{"a": "bad", "a": 5}',
    '{"a": 5, "a": "bad"}',
    '{"a": 5, "\\u0061": null}',
    '{"\\u5408\\u8a08": 5, "q\\": \\"": 1, "": -3, "a.b"  : 2}',
    '{"raw\tcontrol": 1}',
]

FILES = [
    (
        "plain",
        "input/data.txt",
        b"one fox\ntwo foxes\n\nthree mills\nfour\nfive\nsix foxes\nseven\n",
    ),
    ("plain", "input/data.txt.bak", b"older\n"),
    ("numbered", "input/data.txt.2", b"two"),
    ("numbered", "input/data.txt.10", "\ufeffmark\r\nreturn\r\n\r\n霧燈 🌀".encode()),
    ("empty", "input/data.txt", b""),
    ("feeds", "input/data.txt", b"\n\n\n"),
    ("broken", "input/data.txt", b"good line\nmore good lines\nbad \xff byte\n"),
    ("broken", "input/data.txt.good", b"fine\n"),
    ("broken", "overlong", b"\xc0\xaf"),
    ("broken", "surrogate", b"\xed\xa0\x80"),
    ("broken", "cut", b"\xe9\x9c"),
    ("unmatched", "input/data_txt", b"x"),
    ("unmatched", "input/Data.txt", b"\xef\xbb\xbf"),
    ("../odd bucket/.%bucket", "input/data.txt", b"a file\nand a folder"),
    ("../odd bucket/.%bucket", "input/data.txt/_inside", b"y"),
    ("", "", b"nameless"),
    ("names", "..", b"up"),
    ("names", ".hidden.gz", b"not compressed"),
    ("names", "input/data.txt[0] {a,b}*?:+%41\\\n", b"glob"),
    ("names", "input/data.txt" + "旧" * 300, b"long"),
]


def build_edge_case_tables():
    """Build rows for every table, skewed so one source, collection, school and bucket each hold at least a third."""
    rng = random.Random(0)

    def random_timestamp():
        return rng.choice(
            [
                BEFORE_CUTOFF,
                CUTOFF_TIME,
                CUTOFF_TIME + timedelta(hours=rng.randrange(-200, 100)),
            ]
        )

    def random_words():
        return rng.choices(WORDS, k=rng.randrange(1, 12))

    def random_skewed_key(n_other_keys):
        return rng.choice([1, rng.randrange(2, 2 + n_other_keys)])

    def random_scores():
        fields = rng.sample(
            ["a", "A", "a ", "", "合計", "total", "🔭", "Ｚ"], rng.randrange(6)
        )
        return {
            field: rng.choice([None, -1, 5, 5, rng.randrange(100)]) for field in fields
        }

    texts = TEXTS + [" ".join(random_words()) for _ in range(40)]
    lines = [
        ((1 << 33) + 3 * i, random_skewed_key(5), text, None, random_timestamp())
        for i, text in enumerate(texts)
    ]
    lines += [
        (-5, 90, None, None, BEFORE_CUTOFF),
        (-4, 91, "A lone line.", None, BEFORE_CUTOFF),
    ]

    token_lists = [
        None,
        [],
        [None],
        [""],
        [" ", None, "fox"],
        ["only-here"],
        *[["copy", "fox"]] * 20,
    ]
    token_lists += [random_words() for _ in range(40)]
    docs = [
        (1000 - 7 * i, random_skewed_key(4), tokens, random_timestamp())
        for i, tokens in enumerate(token_lists)
    ]
    docs += [
        (2000, 50, None, datetime(2025, 3, 20)),
        (2001, 51, ["unheard"], datetime(2025, 3, 21)),
    ]

    uploads = [(100 + i, *file, random_timestamp()) for i, file in enumerate(FILES)]
    uploads += [
        (
            200 + i,
            "busy",
            f"input/data.txt.{i % 6}",
            "\n".join(random_words()).encode(),
            random_timestamp(),
        )
        for i in range(20)
    ]
    uploads += [
        (1, "spoiled", "input/data.txt", b"\xfe", CUTOFF_TIME),
        (300, "spoiled", "input/data.txt", b"was fine\nonce", BEFORE_CUTOFF),
        (
            2,
            "shortened",
            "input/data.txt",
            b"one\ntwo\nthree\nfour\nfive\nsix",
            BEFORE_CUTOFF,
        ),
        (301, "shortened", "input/data.txt", b"fox\nmill", CUTOFF_TIME),
    ]

    score_maps = [None, {}, {"a": None}, *[random_scores() for _ in range(60)]]
    sheets = []
    for i, scores in enumerate(score_maps):
        taken_at = random_timestamp()
        delay = timedelta(
            hours=rng.choice([-1, 1, 72, 72]), microseconds=rng.randrange(2)
        )
        school_id = rng.choice([1, 1, 2, 3, 99, None])
        exam = rng.choice(["x", "y", None])
        sheets.append(
            (i, school_id, exam, scores, taken_at if i % 9 else None, taken_at + delay)
        )

    return {
        "corpus_lines": lines + lines[5:9] + lines[30:31] * 35,
        "documents": list(enumerate(texts)),
        "articles": list(
            enumerate(
                [*TEXTS, "Dr. Fox left. Was it Dr. Mill? It was (e.g. the mill.) " * 4]
            )
        ),
        "split_samples": [
            (1, None),
            (2, []),
            (3, [None, ""]),
            (4, ["Dr. Fox left.", "It was late."]),
        ],
        "token_docs": docs,
        "doc_labels": [(doc[0], rng.choice(["red", "blue", None])) for doc in docs[::2]]
        + [(9999, "lost")],
        "saved_searches": list(enumerate(SEARCH_TOKEN_LISTS)),
        "stop_words": [(word, "english") for word in "the the of has we".split()]
        + [("fox", "other")],
        "stored_files": uploads,
        "score_sheets": sheets + sheets[:4] + sheets[10:11] * 35,
        "score_fixes": [
            (
                i,
                rng.choice([0, 1, 5, 10, 500]),
                rng.choice(["a", "A", "合計"]),
                rng.choice([None, i]),
                random_timestamp(),
            )
            for i in range(40)
        ],
        "score_grid": [
            (i, rng.choice([1, None]), *rng.choices([None, -1, 40, 999], k=3), None)
            for i in range(30)
        ],
        "score_feed": [
            (i, payload, BEFORE_CUTOFF) for i, payload in enumerate(PAYLOADS)
        ]
        * 2,
        "schools": [
            (1, "north"),
            (2, "north"),
            (3, None),
            *[(i, "unused") for i in range(4, 40)],
        ],
    }
