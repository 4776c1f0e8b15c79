"""Tests for sentence splitting: accuracy on labeled held-out text, and round trips."""

import random
import re
from itertools import accumulate

from pyspark.sql.functions import array_join

from tests.brute_force import assert_chunk_vectors
from tests.support import group_rows, read_rows, collect_sorted_rows, parametrize_plans
from topicloom.functions.tokens import tokenize
from topicloom.operators.sentences import BoundaryModel, fit_boundaries, split_sentences
from topicloom.operators.terms import normalize_terms
from topicloom.plans import inputs, terms
from topicloom.runtime import checkpoint
from topicloom.sources.tables import read_table

# All names and sentences here are synthetic test data.
NOUNS = "river garden letter window bridge ox hat market harbour lantern".split()
NAMES = "Okoro Lindqvist Marsh Tanaka".split()
SENTENCE_TEMPLATES = (
    "The {a} stood near the {b} of Dr. {name} all winter.",
    "Then Mr. {name} took the {a} to the {b}.",
    "They sold a {a}, a {b}, etc. and then they left the {a}.",
    "The list had one {a}, one {b}, etc.",
    "Was the {a} older than the {b}?",
    "They met J. {name} at the {a}, e.g. by the {b}.",
    "The {a} cost 3.50 in the {b}!",
    'Then they said "mind the {a}."',
    "The {a} was... somewhat like a {b}.",
)


def generate_documents(spark, seed, n_docs):
    rng = random.Random(seed)

    def fill_template(template):
        return template.format(
            a=rng.choice(NOUNS), b=rng.choice(NOUNS), name=rng.choice(NAMES)
        )

    sentences = [
        list(map(fill_template, rng.choices(SENTENCE_TEMPLATES, k=8)))
        for _ in range(n_docs)
    ]
    texts = [rng.choice([" ", "  ", "\n"]).join(document) for document in sentences]
    return spark.createDataFrame(list(enumerate(texts)), ["doc_id", "text"]), sentences


def collect_sentences_by_doc(result):
    documents = group_rows(
        collect_sorted_rows(result, "doc_id", "sentence_no"), "doc_id"
    )
    assert all(
        [row["sentence_no"] for row in rows] == list(range(len(rows)))
        for rows in documents.values()
    )
    return {
        doc_id: [row["sentence"] for row in rows] for doc_id, rows in documents.items()
    }


def test_learns_abbreviations_and_splits_held_out_text(spark):
    model = checkpoint(fit_boundaries(generate_documents(spark, 0, 200)[0]))
    assert {row.word for row in model.filter("is_abbreviation").collect()} == {
        "dr",
        "mr",
        "etc",
        "e.g",
        "j",
    }
    held_out, expected = generate_documents(spark, 1, 50)
    assert collect_sentences_by_doc(split_sentences(held_out, model)) == dict(
        enumerate(expected)
    )


def test_splits_paragraphs_and_scripts_without_spaces(spark):
    docs = spark.createDataFrame(
        [(0, " A heading\r\n\r\nIt goes\non. 霧だ。燈だ。 ")], ["doc_id", "text"]
    )
    result = split_sentences(docs, checkpoint(fit_boundaries(docs)))
    assert collect_sentences_by_doc(result) == {
        0: ["A heading", "It goes\non.", "霧だ。", "燈だ。"]
    }


def test_saved_model_predicts_labeled_boundaries_in_held_out_samples(
    spark, data_dir, tmp_path
):
    samples = read_table(spark, data_dir, "split_samples")
    held_out = samples.filter("xxhash64(sample_id) % 4 = 0").withColumnRenamed(
        "sample_id", "doc_id"
    )
    texts = held_out.withColumn("text", array_join("sentences", " "))
    # As in the job, training includes the raw text to be split, but not its boundary labels.
    unlabeled_df = read_table(spark, data_dir, "articles").union(
        texts.drop("sentences")
    )
    model = BoundaryModel.fit(
        unlabeled_df, samples.filter("xxhash64(sample_id) % 4 != 0")
    ).save(str(tmp_path))

    def get_boundary_offsets(documents):
        lengths = {
            key: [len("".join(s.split())) for s in sentences or [] if s]
            for key, sentences in documents.items()
        }
        return {
            (key, end)
            for key, sizes in lengths.items()
            for end in accumulate(sizes[:-1])
        }

    predicted = get_boundary_offsets(
        collect_sentences_by_doc(split_sentences(texts, model.words, model.verdicts))
    )
    labeled = get_boundary_offsets(dict(held_out.collect()))
    assert len(predicted & labeled) > 0.99 * max(len(predicted), len(labeled))


def test_tokenize_splits_off_only_sentence_final_period(spark):
    sentences = spark.createDataFrame(
        [("Dr. Orv left.",), ("(See p. 3, etc.) ",), ("Wait...",)], ["text"]
    )
    assert [
        row[0] for row in sentences.select(tokenize("text", is_sentence=True)).collect()
    ] == [
        ["Dr.", "Orv", "left", "."],
        ["(", "See", "p.", "3", ",", "etc", ".", ")"],
        ["Wait", "..."],
    ]


@parametrize_plans(terms.vectorize_sentences)
def test_vectorize_sentences(spark, tables, result):
    assert_only_whitespace_removed(
        collect_sentences_by_doc(result), read_rows(tables, "articles")
    )
    with_terms = normalize_terms(
        result, inputs.english_stop_words(spark, tables), tokens="tokens"
    )
    for rows in group_rows(
        collect_sorted_rows(with_terms, "sentence_no"), "doc_id"
    ).values():
        assert_chunk_vectors(rows, [row["terms"] for row in rows])
        for row in rows:
            assert re.sub(r"\W", "", "".join(row["tokens"])) == re.sub(
                r"\W", "", row["sentence"]
            )


@parametrize_plans(terms.split_sentences)
def test_split_sentences(tables, result):
    assert_only_whitespace_removed(
        collect_sentences_by_doc(result), read_rows(tables, "documents")
    )


def assert_only_whitespace_removed(sentences_by_doc, docs):
    for doc in docs:
        remaining = (doc["text"] or "").lstrip()
        for sentence in sentences_by_doc.get(doc["doc_id"], []):
            assert (
                sentence
                and sentence == sentence.strip()
                and remaining.startswith(sentence)
            )
            remaining = remaining[len(sentence) :].lstrip()
        assert not remaining
