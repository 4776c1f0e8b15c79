"""Tests for tokenization, stemming and stop word removal."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from tests.awkward import BEFORE_CUTOFF
from tests.support import append_rows, assert_matches_sql
from topicloom.functions import stemming, tokens
from topicloom.operators.terms import ENGLISH_STOP_WORDS, clean_terms, normalize_terms
from topicloom.plans import terms, terms_sql


def evaluate(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Don't pay 3,000.50, she said", "Do n't pay 3,000.50 , she said"),
        ('He said "stop." Then (a--b)...', "He said `` stop . '' Then ( a -- b ) ..."),
        ("CanNot gonna 'Twas cannots", "Can Not gon na 'T was cannots"),
        (" \t ", ""),
    ],
)
def test_tokenize(spark, text, expected):
    assert evaluate(spark, tokens.tokenize(lit(text))) == expected.split()


@pytest.mark.parametrize(
    ("text", "as_prose", "as_sentence"),
    [
        (None, "", ""),
        (b"", "", ""),
        (b"one.   .''  two.)   ", "one . .'' two . )", "one. .'' two . )"),
        (
            b"a,,b,,,c;,d:1,:2",
            "a , ,b , , , c ; , d:1 , :2",
            "a , ,b , , , c ; , d:1 , :2",
        ),
        ("“a”\u2003‚b‘\r".encode(), "“ a ” ‚b ‘", "“ a ” ‚b ‘"),
        # Synthetic corrupted text (invalid UTF-8).
        (
            b"cut\xe2\"off\xf0's",
            "cut\ufffd '' off\ufffd 's",
            "cut\ufffd '' off\ufffd 's",
        ),
    ],
)
def test_tokenize_edge_cases(spark, text, as_prose, as_sentence):
    column = lit(text).cast("string")
    assert evaluate(spark, tokens.tokenize(column)) == as_prose.split()
    assert (
        evaluate(spark, tokens.tokenize(column, is_sentence=True))
        == as_sentence.split()
    )


@pytest.mark.parametrize(
    ("text", "most"),
    [("Mills turn, slowly.", 3), ("It's late.", 4), ('"It\'s\tlate"', 7)],
)
def test_tokenize_skips_unneeded_regex_rules(spark, monkeypatch, text, most):
    monkeypatch.setattr(
        F, "regexp_replace", lambda column, *args: concat(column, lit(" rewritten"))
    )
    assert 0 < evaluate(spark, tokens.tokenize(lit(text))).count("rewritten") <= most


def test_optimized_patterns_match_sql_reference_on_random_punctuation(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"...\"\"\"'''   ,:()[]<>-`»”’„‚\n\x85 1as🌀N;",
        "n't",
        "'LL",
        "cannot",
        "'tis",
        "D'ye",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(10))) for _ in range(30_000)
    ]
    append_rows(
        tmp_path,
        "corpus_lines",
        [(i, 0, text, None, BEFORE_CUTOFF) for i, text in enumerate(texts)],
    )
    assert_matches_sql(
        terms.tokenize(spark, str(tmp_path)), terms_sql.LINE_TOKENS, tmp_path
    )


def test_strip_punctuation(spark):
    stripped = tokens.strip_punctuation(lit(["n't", "'s", "...", "(a-b)", "«y»"]))
    assert evaluate(spark, stripped) == ["n't", "s", "", "a-b", "«y»"]


def test_remove_stopwords(spark):
    input_tokens = lit(["the", "We", "x", "7", "42", "", "fox", "fox", "\\", "it's"])
    filtered_tokens = tokens.remove_stopwords(input_tokens, ["the", "we", "it's"])
    assert evaluate(spark, filtered_tokens) == ["We", "42", "", "fox", "fox"]


def test_porter_stem():
    examples = (
        "caresses>caress ponies>poni ties>tie cats>cat feed>feed agreed>agre plastered>plaster "
        "bled>bled motoring>motor sing>sing conflated>conflat troubled>troubl sized>size hopping>hop "
        "falling>fall hissing>hiss filing>file happy>happi relational>relat rational>ration "
        "digitizer>digit radicalli>radic conditionally>condit geology>geolog hopefully>hope "
        "triplicate>triplic adoption>adopt opinion>opinion replacement>replac probate>probat "
        "rate>rate cease>ceas controll>control roll>roll generalizations>gener oscillators>oscil "
        "dying>die Dying>dy skies>sky news>news died>die spied>spi dry>dri may>may are>are has>ha We>We"
    )
    expected = dict(example.split(">") for example in examples.split())
    assert {word: stemming.porter_stem(word) for word in expected} == expected


def test_stemmer_matches_sql_reference_on_random_words(spark, tmp_path):
    rng = random.Random(0)
    suffixes = [
        *stemming.DOUBLE_SUFFIXES,
        *stemming.DERIVED_SUFFIXES,
        *stemming.FINAL_SUFFIXES,
    ]
    suffixes += 4 * "s ies sses ed eed ied ing y e ll logi".split()
    words = [
        "".join(
            rng.choices("aeoyyYbltswzé", k=rng.randrange(7))
            + rng.choices(suffixes, k=rng.randrange(3))
        )
        for _ in range(50_000)
    ]
    append_rows(
        tmp_path,
        "token_docs",
        [(i, 0, [word], BEFORE_CUTOFF) for i, word in enumerate(words)],
    )
    assert_matches_sql(
        terms.stem_tokens(spark, str(tmp_path)), terms_sql.STEMMED_TOKENS, tmp_path
    )


def test_normalize_terms_and_clean_terms_differ_as_documented(spark):
    stop_words = ENGLISH_STOP_WORDS
    docs = spark.createDataFrame([("We hear the mill has wheels.",)], ["text"])
    assert len(stop_words) == 179
    assert normalize_terms(docs, stop_words).first().terms == [
        "We",
        "hear",
        "mill",
        "ha",
        "wheel",
        "",
    ]
    assert clean_terms(docs, stop_words).first().terms == ["hear", "mill", "wheel"]


def test_clean_terms_ignores_turkish_locale(spark):
    locale = spark._jvm.java.util.Locale
    icu_locale = spark._jvm.com.ibm.icu.util.ULocale
    original_locale = locale.getDefault()
    icu_locale.setDefault(icu_locale("tr_TR"))
    try:
        actual = (
            clean_terms(spark.createDataFrame([("CAFÉINK",)], ["text"]), [])
            .first()
            .terms
        )
    finally:
        icu_locale.setDefault(icu_locale.forLocale(original_locale))
    assert actual == ["caféink"]
