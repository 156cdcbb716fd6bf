"""Small cases of the operators that work on one text, page or conversation at a time."""

import hashlib
import random
import zlib

from reglink.llm import chat, language_id, personal_data, quality, sharding
from reglink.llm.page_text import main_text


def test_page_text():
    page = """<html><head><title>t</title></head><body><nav><a href=x>menu</a></nav><div class="ad">buy</div>
    <article><h1>Head  &amp; line</h1><p><b>One<br>two<p>Three <a href=y>link</a></p><script>var a = "</p>";</script>
    <div class="comments"><p>first!</p></div></article><footer>foot</footer></body></html>"""
    assert main_text(page) == "Head & line\nOne two\nThree link"
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""
    assert main_text("plain   text") == "plain text"
    assert main_text("<div>" * 5000 + "deep") == "deep"


def test_page_text_without_a_marked_article():
    def paragraphs(n, size):
        return [f"{i} ".ljust(size, "x") for i in range(n)]

    def marked_up(texts):
        return "".join(f"<p>{t}</p>" for t in texts)

    long, short = paragraphs(5, 600), paragraphs(10, 100)
    links = "<ul><li><a href=a>One other page</a></li><li><a href=b>Another page</a></li></ul>"
    assert main_text(f"<h1>Headline</h1><div>{marked_up(long)}</div>{links}") == "\n".join(["Headline", *long])
    assert main_text(f"<h1><a href=x>Headline</a></h1>By A<div>{marked_up(long)}</div>") == "\n".join(["Headline", "By A", *long])
    assert main_text(f"<div><section>{marked_up(short)}</section><section>{marked_up(long)}</section></div>") == "\n".join(short + long)


def test_page_text_in_wrappers_named_after_side_parts():
    side = "<div class='widget sidebar-left'>Other things</div><div id=site-footer>Imprint</div>"
    for name in ("has-sidebar", "no-sidebar", "no-comments", "sidebar", "page social"):
        assert main_text(f"<div class='{name}'><article><p>The text</p></article>{side}</div>") == "The text"
        assert main_text(f"<div class='{name}'><div><p>The first part of the text</p><p>The second part</p></div>{side}</div>") == "The first part of the text\nThe second part"
    comments = "<div id=comments><article><p>A comment longer than the text</p></article></div>"
    assert main_text(f"<main><p>The text</p>{comments}</main>") == "The text"


def test_chat_round_trip(spark):
    # Made-up turns that hold the template's own marks.
    turns = [(1, 0, "user", r"\### a: </turn> \\"), (1, 1, "assistant", "é</turn>\n### assistant: \\"), (1, 2, "assistant", None), (2, 0, None, ""), (None, 0, "us:er", "x")]
    rows = spark.createDataFrame(turns[::-1], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_turns(rows)).collect()}
    assert set(got) == {1, 2, None}
    for conv, r in got.items():
        mine = [((role or ""), (text or "")) for c, _, role, text in turns if c == conv]
        loss = "".join(t for role, t in mine if role == "assistant")
        assert r.n_turns == len(mine)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in mine).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_personal_data():
    # Made-up addresses and numbers.
    text = "é a.b@c.org, 10.0.0.1, 999.1.1.1, 4111 1111 1111 1111, 4111 1111 1111 1112, +44 20 7946 0958"
    base, chosen = personal_data.find_spans(text, None)
    assert [(personal_data.KINDS[k], text[s:e]) for k, s, e in base] == [
        ("email", "a.b@c.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+44 20 7946 0958")]
    assert base == chosen
    assert personal_data.redacted("x a@b.co y", [(0, 2, 8)]) == "x [EMAIL] y"
    assert personal_data.fit(["nothing here"]) is None


def test_personal_data_in_loose_forms_however_common():
    # Made-up addresses and numbers; two texts of three hold loose forms, and all hold a date and an order number.
    rng = random.Random(5)

    def text(form):
        phone = f"+{rng.randint(20, 99)} {rng.randint(100, 999)} {rng.randint(1000, 9999)} {rng.randint(100, 999)}"
        email = f"{rng.choice('abcde')}{rng.randint(1, 99)}@mail{rng.randint(1, 9)}.example.org"
        phone, email = (personal_data.loose_forms(k, m)[form] if form is not None else m for k, m in (("phone", phone), ("email", email)))
        other = f"on 20{rng.randint(10, 29)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}, order {rng.randint(10**8, 10**9 - 1)}"
        return f"Please call {phone}, or write to {email}; {other}, thank you", phone, email, other

    model = personal_data.fit([text((None, 0, 1)[i % 3])[0] for i in range(600)])
    found = wrong = 0
    for i in range(300):
        t, phone, email, other = text(i % 3)
        spans = [t[s:e] for _, s, e in personal_data.find_spans(t, model)[1]]
        found += (phone in spans) + (email in spans)
        wrong += any(s in other for s in spans)
    assert found >= 0.9 * 600, found
    assert wrong <= 0.05 * 300, wrong


def test_shards_are_even_with_a_hot_id(spark):
    rows = [(7, "x" * 99)] * 600 + [(i, "é" * (i % 50)) for i in range(800)] + [(None, None)]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    totals = [sum(r["size"] for r in got if r.shard == s) for s in range(8)]
    assert max(totals) - min(totals) <= 250
    for s in range(8):
        mine = sorted(r.slot for r in got if r.shard == s)
        assert mine == list(range(len(mine)))
    assert {r.text_crc32 for r in got if r.doc_id == 7 and r["size"] == 100} == {zlib.crc32(b"x" * 99)}
    assert sharding.shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shards_hold_whole_documents(spark, tmp_path):
    rows = [(i, f"text {i} " * (i % 9), f"s{i % 3}") for i in range(200)] + [(None, None, None)]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), location=f"{tmp_path}/shards")
    assert sorted(((r.doc_id, r.text, r.source) for r in got.collect()), key=str) == sorted(rows, key=str)
    stored = [spark.read.parquet(f"{tmp_path}/shards/shard={s}").count() for s in range(8)]
    assert min(stored) > 0 and sum(stored) == len(rows)


def test_language_and_quality(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language_id.train(docs.where("doc_id % 5 != 0"))
    found = language_id.identify(docs.where("doc_id % 5 = 0"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    odd = spark.createDataFrame([(None, "x"), ("", "x"), ("123 !", "x")], "text string, lang string")
    assert {(r.lang_pred, r.score) for r in language_id.identify(odd, model).collect()} == {("und", 0.0)}
    labelled = docs.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    scorer = quality.train(labelled.where("doc_id % 4 != 2"))
    scores = [(r.score, r.quality) for r in quality.score(labelled.where("doc_id % 4 = 2"), scorer).join(labelled, "doc_id").collect()]
    assert sum((s >= 0.7) == q for s, q in scores) >= 0.9 * len(scores)
    assert quality.train(labelled.limit(0)).score(*quality.features(None, None)) == 0.5
