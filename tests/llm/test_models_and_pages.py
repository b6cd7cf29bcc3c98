"""Classifiers by their accuracy on texts they have not seen; pages and captures by example."""

import random

import pytest
from pyspark.sql import functions as F

from marketlane.llm.html_text import html_to_text, render_pages
from marketlane.llm.languages import detect_language, fit_languages
from marketlane.llm.quality import fit_quality, score_quality
from marketlane.llm.revisits import canonical_url, resolve_revisits
from marketlane.llm.toxicity import fit_toxicity, score_toxicity

ODD = [(9001, None), (9002, ""), (9003, "  "), (9004, "?!"), (None, "some text"), (9005, "word " * 50_000)]
SCHEMA = "doc_id long, text string, score string"


def _labelled(spark, good, bad, count=600):
    """Made-up texts: odd ids come from ``bad``, even ones from ``good``."""
    rng = random.Random(1)
    rows = [(i, (bad if i % 2 else good)(rng), "old") for i in range(count)]
    docs = spark.createDataFrame(rows + [(*r, "old") for r in ODD], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(count)] + [(None, 1), (1, 1)], "doc_id long, label int")
    return docs, labels


def _right(scored, good_is):
    rows = [r for r in scored.collect() if r.doc_id is not None and 400 <= r.doc_id < 600]
    assert len(rows) == 200
    return sum((r.score >= 0.5) == (r.doc_id % 2 == good_is) for r in rows) / 200


def _words(rng, count=80):
    return [f"word{rng.randrange(300)}" for _ in range(count)]


def test_toxicity_is_learned_from_words(spark):
    docs, labels = _labelled(spark, lambda r: " ".join(_words(r)), lambda r: " ".join([*_words(r), r.choice(["Nasty", "vile"]), "you"]))
    labels = labels.withColumnRenamed("label", "toxic").where("doc_id is null or doc_id < 400")
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    assert _right(scored, 1) > 0.95
    assert scored.count() == docs.count() and scored.where("score is null or score < 0 or score > 1").count() == 0
    empty = score_toxicity(docs, fit_toxicity(docs, labels.limit(0)))
    assert empty.where("score <> 0.5").count() == 0


def test_quality_is_learned_from_statistics(spark):
    docs, labels = _labelled(spark, lambda r: " ".join(w + "###" for w in _words(r)), lambda r: " ".join(_words(r)) + ".")
    labels = labels.withColumnRenamed("label", "quality").where("doc_id is null or doc_id < 400")
    scored = score_quality(docs, fit_quality(docs, labels))
    assert _right(scored, 1) > 0.95
    assert scored.count() == docs.count() and scored.where("score is null or score < 0 or score > 1").count() == 0
    assert score_quality(docs, fit_quality(docs, labels.limit(0))).where("score <> 0.5").count() == 0


def test_languages_of_seen_and_unseen_words(spark):
    rng = random.Random(2)
    parts = {"aa": ["ka", "ri", "to"], "bb": ["schl", "übe", "ung"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=4)) for _ in range(30)), lang) for i in range(200) for lang in parts]
    docs = spark.createDataFrame(rows + [(i, t, None) for i, t in ODD], "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id < 150"))
    found = detect_language(docs, model).where("doc_id >= 150").collect()
    assert all(r.lang_pred == (r.lang or r.lang_pred) for r in found)
    assert {r.doc_id: r.lang_pred for r in found if r.doc_id in (9001, 9002, 9004)} == dict.fromkeys((9001, 9002, 9004), "und")
    unseen = spark.createDataFrame([(1, "karitokaritokari"), (2, "ÜBEUNGSCHLÜBEUNG")], "doc_id long, text string")
    assert [r.lang_pred for r in detect_language(unseen, model).orderBy("doc_id").collect()] == ["aa", "bb"]
    assert detect_language(unseen, fit_languages(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_pages_keep_their_layout(spark):
    page = """<title>x</title><h1>A  b</h1>one<p>two<br>three<ul><li>a<li>b<ol start=3><li>c</ol><li hidden>no</ul>
    <table><tr><th>Name<th>N<tr><td>long name<td>1</table><script>var a = "</p>"</script>
    <div style="display: none">no</div>R&amp;D<pre> x\n  y</pre>"""
    assert html_to_text(page).split("\n") == [
        "A b", "", "one", "", "two", "three", "", "- a", "- b", "", "  3. c", "", "Name       N", "long name  1", "", "R&D", "", " x", "  y",
    ]
    assert html_to_text("<div>" * 5000 + "deep") == "deep"
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>a")], "page_id long, html string")
    assert [r.text for r in render_pages(pages).orderBy("page_id").collect()] == ["", "", "a"]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<head><title>T</title><p>Text", "Text"),
        ("<html><head><meta charset=utf-8><style>p {}</style>\nText <b>bold</b>", "Text bold"),
        ("<head><title>T</title></head><body>Text", "Text"),
        ("<table><thead><th>A<th>B</thead><tbody><tr><td>1<td>2</table>", "A  B\n1  2"),
        ("<table><td>1<td>2<tr><td>3<td>4</table>", "1  2\n3  4"),
        ("<table><colgroup><col><tr><td>1<td>22<tr><td>333<td>4</table>", "1    22\n333  4"),
        ("<table><tbody><div>Note</div><tr><td>1</table>", "Note\n1"),
        ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f<td>g<td>h</table>", "a  b  c\n   d  e\nf  g  h"),
        ("<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d</table>", "a  b\n   c\n   d"),
        ("<table><tr><td colspan=200>a<td>b<tr><td>c<td>d</table>", "a    b\nc  d"),
        (f"<table><tr><td colspan={'9' * 5000}>a<td>b</table><ol start={'9' * 5000}><li>c</ol>", "a  b\n\n1. c"),
        ("<div>a <svg/>b <svg><path/><g/></svg>c</div>d", "a b c\nd"),
        ("<div/>a<p hidden/>b<p>c", "a\n\nc"),
    ],
)
def test_pages_may_omit_tags(page, text):
    assert html_to_text(page) == text


def test_revisits_take_the_latest_earlier_response(spark):
    def record(name, kind, hour, headers, body=None, url="http://www.Site.example/a/?b=2&a=1&utm_source=x#top"):
        return (name, kind, url, hour * 3600, 200 if kind == "response" else 304, headers, body)

    rows = [
        record("r1", "response", 1, {"ETag": "1", "Content-Length": "3", "X": "old"}, "one"),
        record("r2", "response", 3, {"etag": 'W/"2"'}, "two", "https://site.example:443/a?a=1&b=2"),
        record("v1", "revisit", 2, {"ETAG": "1", "content-length": "0", "x": "new"}),
        record("v2", "revisit", 4, {"etag": '"2"'}),
        record("v3", "revisit", 5, {"etag": "3"}),
        record("v4", "revisit", 1, {"etag": "1"}),
        record("v5", "revisit", 6, None, url=None),
        record("v6", "revisit", 7, None),
    ]
    schema = "record_id string, record_type string, url string, s long, status int, headers map<string,string>, body string"
    records = spark.createDataFrame(rows + rows[:1], schema).withColumn("fetched_at", F.timestamp_seconds("s"))
    got = {r.record_id: (r.outcome, r.refers_to, r.body, r.headers) for r in resolve_revisits(records).collect()}
    assert got == {
        "v1": ("resolved", "r1", "one", {"etag": "1", "content-length": "3", "x": "new"}),
        "v2": ("resolved", "r2", "two", {"etag": '"2"'}),
        "v3": ("changed", "r2", None, None),
        "v4": ("missing", None, None, None),
        "v5": ("missing", None, None, None),
        "v6": ("changed", "r2", None, None),
    }
    assert resolve_revisits(records.limit(0)).count() == 0
    assert records.select(canonical_url(F.col("url"))).distinct().count() == 2


def test_hidden_text_stays_hidden_at_any_depth(spark):
    inner = "<script>var a = 1</script><div hidden><div>deep</div> secret</div><style>p {}</style><p>seen</p>"
    outer = "<div style='display:none'>" + "<div>" * 300 + "x" + "</div>" * 300 + "buried</div>after"
    pages = [(1, "<div>" * 300 + inner + "</div>" * 300 + "end"), (2, outer)]
    result = render_pages(spark.createDataFrame(pages, "page_id long, html string"))
    assert {row.page_id: row.text.split() for row in result.collect()} == {1: ["seen", "end"], 2: ["after"]}
