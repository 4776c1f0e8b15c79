"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "two words",
    "two\vwords ",
    "É é \u00a0 \u2028 ß İ",
    "日本語のテキスト 🧿🧿 e\u0301 \u0301",
    "nul\0inside \x01 and ▁marks▁ ▁▁",
    "<s> </s> <unk> <0x41> <|endoftext|> it's",
    " " * 75 + "indented" + " " * 31,
    "a" * 700,
    "ab" * 400 + " tail",
]


def generate_random_text(rng, n_words, vocab_size=5000):
    """Generate a text of ``n_words`` random words."""
    return " ".join(f"w{rng.randrange(vocab_size)}x" for _ in range(n_words))


def apply_random_edits(rng, text, n_edits):
    """Apply ``n_edits`` random word deletions, substitutions or insertions to ``text``."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [
                [],
                [generate_random_text(rng, 1)],
                [words[pos], generate_random_text(rng, 1)],
            ]
        )
    return " ".join(words)


def generate_overlapping_texts(seed=0):
    """Generate texts keyed by ID: originals, exact and near duplicates, edit chains, shared passages and edge cases."""
    rng = random.Random(seed)
    shared_passage = generate_random_text(rng, 60)
    shared_line = generate_random_text(rng, 8)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_random_text(rng, 20_000)]
    for _ in range(12):
        original = revision = generate_random_text(rng, rng.randint(20, 200))
        texts += [original] * rng.randint(1, 3) + [
            apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(5)
        ]
        texts += [revision := apply_random_edits(rng, revision, 2) for _ in range(4)]
    texts += [
        f"{generate_random_text(rng, rng.randint(0, 20))} {shared_passage} {generate_random_text(rng, rng.randint(0, 9))}"
        for _ in range(40)
    ]
    texts += [
        f"{generate_random_text(rng, 14, 2)} {shared_line} {generate_random_text(rng, 14, 2)}"
        for _ in range(40)
    ]
    return dict(zip(rng.sample(range(-(1 << 40), 1 << 40), len(texts)), texts))


def create_documents_df(spark, texts):
    """Create a ``doc_id, text`` DataFrame from a dict or pairs, plus columns that collide with names operators use."""
    pairs = list(texts.items() if isinstance(texts, dict) else texts)
    ids, values = zip(*pairs) if pairs else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(values, pa.string())}
    )
    colliding_cols = ("id", "count", "row", "score", "findings", "text_hash", "a.b")
    return spark.createDataFrame(table).selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in colliding_cols)
    )


def collect_by_id(df, key_col="doc_id"):
    """Collect rows into a dict keyed by ``key_col``, asserting that the keys are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row.pop(key_col): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def compute_expected_components(ids, edges):
    """Compute each node's degree and component ID (the smallest reachable ID) by depth-first search."""
    neighbors = {node_id: set() for node_id in ids}
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    roots = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbors[node]
    return {
        node_id: {"n_links": len(neighbors[node_id]), "component_id": roots[node_id]}
        for node_id in ids
    }
