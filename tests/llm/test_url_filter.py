"""Tests for the URL filter. All URLs are synthetic."""

import math
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from topicloom.llm.queries import URL_RULES, filter_urls
from topicloom.llm.url_filter import (
    Unigrams,
    UrlModel,
    classify_urls,
    extract_visible_text,
    generate_weak_labels,
)
from topicloom.operators.joins import BROADCAST_LIMIT_KEY


def create_pages_df(spark, urls):
    return spark.createDataFrame(
        [(url, "clash", "other") for url in urls],
        "url string, host string, more string",
    )


def run_url_filter(spark, data_dir, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).write.parquet(f"{data_dir}/pages.parquet")
    return filter_urls(spark, str(data_dir)).collect()


@pytest.fixture(scope="module")
def model(spark):
    texts_df = spark.createDataFrame(
        [("Garden tools and lucky river boats",), (None,)], "text string"
    )
    hosts = [
        "garden-tools",
        "river-boats",
        "city-news",
        "essex-books",
        "lucky-casino",
        "best-poker",
    ]
    return UrlModel.fit(
        generate_weak_labels(
            create_pages_df(spark, [f"http://{host}.test/" for host in hosts * 20])
        ),
        Unigrams.fit(texts_df),
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.floats(1, 9)),
    st.text("abc", min_size=1, max_size=9),
)
def test_viterbi_finds_minimum_cost_segmentation(costs, text):
    unigrams = Unigrams(costs, 5.0)
    segmentations = (
        split_points
        for count in range(len(text))
        for split_points in combinations(range(1, len(text)), count)
    )
    min_cost = min(
        sum(
            unigrams.cost(text[start:end])
            for start, end in pairwise([0, *split_points, len(text)])
        )
        for split_points in segmentations
    )
    assert "".join(unigrams.segment(text)) == text
    assert sum(map(unigrams.cost, unigrams.segment(text))) == pytest.approx(min_cost)


def test_unseen_concatenated_names_are_classified_by_segmented_words(spark, model):
    expected = {
        "http://luckycasinojackpot.test/": (
            ["lucky", "casino", "jackpot", "test"],
            "block",
        ),
        "http://essexgardentools.test/": (
            ["essex", "garden", "tools", "test"],
            "allow",
        ),
        "http://qqq.test/BestPoker24": (["qqq", "test", "best", "poker"], "block"),
    }
    rows = classify_urls(create_pages_df(spark, expected), model).collect()
    assert {row.url: (row.words, row.verdict) for row in rows} == expected


def test_naive_bayes_score_matches_manual_calculation(spark):
    labelled_urls = [
        ("://a.a", True),
        ("://a.b", False),
        ("://b.b", False),
        ("://a", None),
    ]
    model = UrlModel.fit(
        spark.createDataFrame(labelled_urls, "url string, blocked boolean"),
        Unigrams({}, 1.0),
        0.6,
    )
    odds = 2 / 3 * (2 / 2 + 0.1) / (1 / 4 + 0.1)
    assert math.isclose(
        classify_urls(create_pages_df(spark, ["://a.c"]), model).first().block_score,
        odds / (1 + odds),
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, model):
    expected = {
        "https://WWW.Example.NET/en/a?x=/de/#y": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/"),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/"),
        "https://example.net": ("example.net", "", None),
        "https://example.net:80/": ("example.net:80", "/", None),
        "x://net/": ("net", "/", "net/"),
        "x://É.org/fr/\nb://c": ("É.org", "/fr/\nb://c", "org/fr/"),
        "x://a?b/c": ("a", "", None),
        "x://" + "long" * 5000: ("long" * 5000, "", None),
        "example.net/": ("", "", None),
        None: ("", "", None),
    }
    rows = classify_urls(
        create_pages_df(spark, [*expected, None]), model, URL_RULES
    ).collect()
    assert len(rows) == len(expected) + 1 and {row.more for row in rows} == {"other"}
    assert {row.url: (row.host, row.path, row.rule) for row in rows} == expected
    verdicts = {row.rule: row.verdict for row in rows if row.rule}
    assert verdicts == {"example.net/en/": "allow", "net/": "block", "org/fr/": "allow"}
    assert {row.verdict for row in rows} == {"allow", "block"}


def test_large_vocabulary_retains_rarest_word(spark):
    common_words_df = spark.range(120_000).selectExpr(
        "repeat(translate(string(id), '0123456789', 'cdfghjklmn') || ' ', 2) text"
    )
    unigrams = Unigrams.fit(
        common_words_df.union(spark.sql("SELECT 'Tibetans'")), seeds=["bet"]
    )
    assert unigrams.unknown_cost == pytest.approx(math.log(240_001 * 1.1 + 1))
    assert unigrams.costs.count() == 120_002
    assert unigrams.with_words(spark.range(1), lit("tibetans")).first().words == [
        "tibetans"
    ]


def test_segmentation_is_identical_with_joined_and_broadcast_costs(
    spark, configure, model
):
    long_word = "donaudampfschifffahrtsgesellschaft"
    texts_df = spark.createDataFrame(
        [(f"Über {long_word} {long_word}en river 𠀀𠀁",)], "text string"
    )
    model = UrlModel(Unigrams.fit(texts_df), model.prior, model.evidence)
    urls = [
        f"x://best{long_word}über.qqq/River2river",
        "x://𠀀𠀁𠀂",
        "x://" + "long" * 500,
        "x://1",
        None,
        None,
    ]
    expected = classify_urls(create_pages_df(spark, urls), model).collect()
    assert expected[0].words == ["best", long_word, "über", "qqq", "river", "river"]
    configure(BROADCAST_LIMIT_KEY, 0)
    assert sorted(
        classify_urls(create_pages_df(spark, urls), model).collect(), key=str
    ) == sorted(expected, key=str)


def test_extract_visible_text_strips_markup(spark):
    expected = {
        '<title>A</title><script>t="</p>"</script><STYLE>p{}</STYLE><!-- <b>x --><p id="a>b">B</p>': [
            "A",
            "B",
        ],
        "caf&eacute; &lt;b&gt; 1 < 2<a href='cut": ["café", "<b>", "1", "<", "2"],
        "<a " + "b=c " * 50_000 + ">&#" + "1" * 5000: [],
        None: [],
    }
    rows = (
        spark.createDataFrame([(html,) for html in expected], "html string")
        .select(extract_visible_text())
        .collect()
    )
    assert [text.split() for (text,) in rows] == list(expected.values())


def test_vocabulary_includes_words_from_page_body(spark, tmp_path):
    (row,) = run_url_filter(
        spark,
        tmp_path,
        [("http://example.com/tibetans", "<title>News</title><p>On Tibetans</p>")],
    )
    assert row.words == ["example", "com", "tibetans"]


@pytest.mark.parametrize(
    ("words", "n_pages"),
    [(["best", "online", "casino"], 1), (["free", "casino", "bets"], 150)],
)
def test_blocks_concatenated_spam_hosts_that_appear_in_page_text(
    spark, tmp_path, words, n_pages
):
    spam_host = "".join(words)
    hosts = [
        "gardentools",
        "river-boats",
        "essexbooks",
        "alphabet",
        "tibetans",
    ] * 60 + [spam_host] * n_pages
    html_template = "<title>{0}</title><p>Garden tools and river boats of Tibetans</p><footer>{0}.test, {1}.test</footer>"
    rows = run_url_filter(
        spark,
        tmp_path,
        [
            (f"http://{host}.test/", html_template.format(host, spam_host))
            for host in hosts
        ],
    )
    assert len(rows) == len(hosts)
    assert [row.words for row in rows if row.verdict == "block"] == [
        [*words, "test"]
    ] * n_pages
