"""Toxicity, host rules, secrets and page text on made-up rows."""

from __future__ import annotations

import base64
import json
import random

from pyspark.sql import functions as F

from issuelens.llm import host_rules, page_text, secret_scan, toxicity
from tests.llm.texts import table, words


def test_misspelled_and_quoted_terms():
    # Mild insults, made up for the test.
    automaton = toxicity.Automaton(["idiot", "stupid", "scum"])
    edits = {w: automaton.match(w) for w in ["idiots", "idoit", "idit", "idiiot", "id1ot", "odiot", "scun", "stpid", "idle", "stupor"]}
    assert edits == {"idiots": (0, 0), "idoit": (1, 0), "idit": (1, 0), "idiiot": (1, 0), "id1ot": (1, 0),
                     "odiot": None, "scun": None, "stpid": (1, 1), "idle": None, "stupor": None}
    _, plain = toxicity.matches(automaton, "what an idiot you are")
    _, quoted = toxicity.matches(automaton, 'the sign read "no idiot here" in red')
    assert [m[3] for m in plain] == [False] and [m[3] for m in quoted] == [True]


def test_held_out_documents_are_told_apart(spark, medium_dir):
    rows = toxicity.document_toxicity(spark, medium_dir)
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").where("toxic IS NOT NULL")
    held = rows.where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("right"), F.count("*").alias("n")).first()
    assert held["n"] > 50 and held["right"] > 0.93


def test_scores_without_labels_or_text(spark):
    docs = table(spark, [None, "", "some text"])
    model = toxicity.learn(docs.select("text", F.lit(0).alias("toxic")))
    assert all(r.score < 0.5 for r in toxicity.scored(docs, model).collect())


def test_a_failing_host_takes_its_documents_along(spark):
    rng = random.Random(1)
    good = [" ".join(words(rng, 80)) for _ in range(40)]
    texts = [good[i] if i % 2 or i == 0 else "too short" for i in range(40)] + [None, ""]
    rows = {r.id: r for r in host_rules.judged(spark, table(spark, texts)).collect()}
    assert rows[2].kept and not rows[1].kept and not rows[1].base_failed  # all else on its host fails
    assert rows[41].n_words == 0 and rows[41].base_failed
    assert host_rules.judged(spark, table(spark, [])).count() == 0


def der(tag: int, content: bytes) -> bytes:
    size = len(content)
    head = bytes([size]) if size < 128 else bytes([0x82]) + size.to_bytes(2, "big")
    return bytes([tag]) + head + content


def test_only_structures_of_keys_are_reported():
    # Keys and tokens below are made up for the test and open nothing.
    key = der(0x30, b"".join(der(0x02, bytes([7 + i]) * (1 if i == 0 else 40)) for i in range(9)))
    text = base64.b64encode(key).decode()
    broken = base64.b64encode(key[:-1] + b"").decode()
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    assert secret_scan.find_secrets(f"a {text} b") == [("der_key", 2, 2 + len(text))]
    assert secret_scan.find_secrets(f"a {broken} b") == []
    assert [s[0] for s in secret_scan.find_secrets(f"x {header}.eyJhIjoxfQ.c2lnbmF0dXJl")] == ["signed_token"]
    assert secret_scan.find_secrets("x eyJhIjoxfQ.eyJhIjoxfQ.c2lnbmF0dXJl") == []


def test_keys_are_found_however_their_lines_are_broken():
    # The keys are made up for the test and open nothing.
    numbers = b"".join(der(0x02, bytes([7 + i]) * (1 if i == 0 else 40)) for i in range(9))
    shell = secret_scan.SHELL_KEY + b"".join(len(x).to_bytes(4, "big") + x for x in (b"none", b"none", b""))
    shell += (1).to_bytes(4, "big") + b"".join(len(x).to_bytes(4, "big") + x for x in (b"p" * 51, b"s" * 136))
    for kind, key in (("der_key", der(0x30, numbers)), ("der_key", der(0x30, numbers + der(0x02, b"12"))), ("shell_key", shell)):
        whole = base64.b64encode(key).decode()
        for letters in (whole, whole.rstrip("=")):
            for line_break in ("\n", "\r\n", "\n    ", "\\n", "\\r\\n", "\\\\n"):
                lines = line_break.join(letters[i : i + 64] for i in range(0, len(letters), 64))
                for after in ("", f"{line_break}-----END", f"{line_break}PORT=8080", f"{line_break}and so on"):
                    text = f"key: -----BEGIN KEY-----{line_break}{lines}{after}"
                    assert [(k, text[a:b]) for k, a, b in secret_scan.find_secrets(text)] == [(kind, lines)]


def test_plain_patterns():
    # Made-up credentials.
    text = "é Password: 'hunter2hunter' token=abc AKIA" + "A1" * 8 + " " + "0a" * 12 + " api_key = \"q-w_e.r/t\""
    found = secret_scan.find_secrets(text)
    assert [text[a:b] for _, a, b in found] == [
        "Password: 'hunter2hunter", "AKIA" + "A1" * 8, "0a" * 12, "api_key = \"q-w_e.r/t"]
    assert secret_scan.find_secrets(None) == [] == secret_scan.find_secrets("")


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>t</title><script>if (a</p>b) x()</script></head><body>{body}</body></html>"


def test_the_varying_slot_is_the_content(spark):
    pages = [(i, f"http://a.example/{i}", page(
        f"<div>Welcome to our site, read by thousands of people every single day</div><div><h1>Title {i}</h1><p>Story&nbsp;{i} &amp;\n more {'word ' * (20 + i)}"
        f"<p>End {i}<div>Printed from our site</div></div><div class='comments'>Reader {i} says hello</div><div>All rights reserved by the site</div>"))
        for i in range(20)]
    pages += [(20, "http://b.example/", "<p>Alone &lt;here&gt;"), (21, None, None), (22, "http://b.example/x", "")]
    rows = {r.page_id: r.text for r in page_text.extracted(
        spark, spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(20):
        assert rows[i] == f"Title {i}\nStory {i} & more {('word ' * (20 + i)).strip()}\nEnd {i}"
    assert rows[20] == "Alone <here>" and rows[21] == rows[22] == ""


def test_copied_articles_stay_whole(spark):
    body = page("<nav><a>Home</a></nav><article><h1>One title</h1><p>The same story everywhere.</p></article><footer>f</footer>")
    rows = page_text.extracted(spark, spark.createDataFrame(
        [(i, "http://a.example/x", body) for i in range(30)], "page_id long, url string, html string")).collect()
    assert {r.text for r in rows} == {"One title\nThe same story everywhere."} and len(rows) == 30


def page_rows(spark, bodies, url="http://a.example/"):
    """The text of each page; ``bodies`` are made up for the tests."""
    rows = [(i, url and f"{url}{i}", page(body)) for i, body in enumerate(bodies)]
    found = page_text.extracted(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_names_that_only_contain_a_noise_word_are_content(spark):
    rng = random.Random(2)
    stories = [" ".join(words(rng, 60)) for _ in range(5)]
    for start in ('<div class="content no-sidebar">', '<div class="post has-comments share-enabled">', '<div class="widget">',
                  '<form id="search"><article>'):
        got = page_rows(spark, [
            f'<div class="menu">Home</div>{start}<h2 id="search">Search {i}</h2><section id="related-work"><p>{story}</p></section>'
            f'<div class="share">Send {i}</div>' for i, story in enumerate(stories)])
        assert got == [f"Search {i}\n{story}" for i, story in enumerate(stories)]


def test_long_comments_beside_an_article_are_left_out(spark):
    rng = random.Random(4)
    stories = [" ".join(words(rng, 40)) for _ in range(5)]
    assert page_rows(spark, [f'<article><p>{story}</p></article><div class="comments"><p>{" ".join(words(rng, 90))}</p></div>'
                             for story in stories]) == stories


def test_pages_of_another_layout_keep_their_text(spark):
    rng = random.Random(6)
    stories = [" ".join(words(rng, 50)) for _ in range(24)]
    kinds = ["<main><p>{}</p></main>"] * 5 + ["<article><p>{}</p></article>"]
    assert page_rows(spark, [kinds[i % 6].format(story) for i, story in enumerate(stories)]) == stories
    kinds = ["<div>Menu {1}</div><div><p>{0}</p></div>"] * 5 + ["<div><p>{0}</p></div><div>Menu {1}</div>"]
    for url in ("http://a.example/", None):
        texts = page_rows(spark, [kinds[i % 6].format(story, i) for i, story in enumerate(stories)], url)
        assert all(story in text for story, text in zip(stories, texts))


def test_small_hosts_have_a_template_too(spark):
    rng = random.Random(8)
    for pages in (3, 9):
        stories = [" ".join(words(rng, 50)) for _ in range(pages)]
        assert page_rows(spark, [f"<article><p>{story}</p><div>Printed from our site</div></article>" for story in stories]) == stories


def test_deep_pages_keep_their_text(spark):
    deep = "<div>" * 100_000 + "<p>Far down</p>" + "</div>" * 50_000 + "Still down"
    pages = [(i, f"http://a.example/{i}", deep + f" {i}") for i in range(3)]
    rows = page_text.extracted(spark, spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {i: f"Far down\nStill down {i}" for i in range(3)}


def test_only_attributes_hide_elements():
    for shown in ('title="a hidden gem"', "data-x='display: none'", 'title=hidden', 'class="x hidden-gem"', 'alt="aria-hidden=true"'):
        assert not page_text.is_noise("p", " " + shown, True)
    for hidden in ("hidden", 'id="a" hidden', 'hidden=""', 'style="color: red; display: none"', "aria-hidden=true", 'title="a" aria-hidden="true"'):
        assert page_text.is_noise("p", " " + hidden, True)


def test_secrets_in_awkward_texts(spark):
    # Made-up tokens and keys; the headers are nested on purpose.
    nested = base64.urlsafe_b64encode(b'{"a":' * 100_000).decode().rstrip("=")
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    texts = [f"{nested}.eyJhIjoxfQ.c2ln", "eyJ" * 300_000, "MIIE" + "A" * 60 + "\n", ("MIIE" + "A" * 60 + "\n") * 20_000, f"x_{header}.a.b", f"a.{header}.b.c", None]
    rows = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.scanned(table(spark, texts)).collect()}
    assert [rows[i] for i in (1, 2, 3, 4, 7)] == [[]] * 5
    assert rows[5] == [("signed_token", 2, len(texts[4]))] and rows[6] == [("signed_token", 2, len(texts[5]))]
