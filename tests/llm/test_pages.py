"""Page, URL and dialogue jobs on small made-up rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import zstandard
from pyarrow import fs

from heatwindow.llm import perspectives, url_lists, warc, wrappers

# Pages made up for the test: two templates of one host, unclosed tags, and comments of readers.
PAGE = (
    "<html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body><nav><ul><li>Home<li>News</ul></nav><!-- x -->"
    "<div class='ad'>Buy</div><article><h1>One &amp; two</h1><p><b>First\n  line<br><p>Second</p><section class='comments'><p>me too</p></section></article>"
    "<footer>&copy; site</footer></body></html>"
)
SHORT = "<body><div id=cookie-notice>OK?</div><article><h1>Only</h1></article><form><p>Name</p></form>"


def test_main_text(spark):
    rows = [(1, "http://a.example/1", PAGE), (2, "http://a.example/2", SHORT), (3, None, None), (4, "x", "plain <3 text"), (1, "http://a.example/1", PAGE)]
    got = wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = sorted((r.page_id, r.text) for r in got)
    article = "One & two\n\nFirst line\n\nSecond"
    assert texts == [(1, article), (1, article), (2, "Only"), (3, ""), (4, "plain <3 text")]


def test_texts_of_the_template_are_left_out(spark):
    # Pages made up for the test: no element or class says what is the article.
    page = lambda i: f"<body><div><p>Home</p><p>Contact</p></div><div><h1>Title {i}</h1><p>Text {i}</p>{'<p>Read more</p>' * (i % 4 > 0)}<p>End {i}</p></div><b>All rights</b></body>"
    rows = [(i, "http://a.example/", page(i)) for i in range(12)]
    # One page many times is no template, and neither are the few pages of a small host.
    rows += [(100 + i, "http://b.example/", page(1)) for i in range(9)] + [(200 + i, "http://c.example/", page(i)) for i in range(2)]
    got = {r.page_id: r.text for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == len(rows)
    assert all(got[i] == f"Title {i}\n\nText {i}\n\nEnd {i}" for i in range(12))
    assert all(got[i].startswith("Home\n\nContact\n\nTitle") for i in got if i >= 100)


def test_repeated_headings_within_the_text_stay(spark):
    # Recipes made up for the test: the same headings on every page, within an article or between texts that vary.
    for around in ("article", "div"):
        page = lambda i: (
            f"<body><div><p>Home</p></div><{around}><h1>Cake {i}</h1><h2>Ingredients</h2><p>{i} eggs</p>{'<p>Print</p>' * (i % 4 > 0)}"
            f"<h2>Steps</h2><p>Stir {i} times</p></{around}><div><p>All rights</p></div></body>"
        )
        rows = [(i, "http://a.example/", page(i)) for i in range(12)]
        got = {r.page_id: r.text.split("\n\n") for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
        for i in range(12):
            button = ["Print"] * (around == "article" and i % 4 > 0)
            assert got[i] == [f"Cake {i}", "Ingredients", f"{i} eggs", *button, "Steps", f"Stir {i} times"]


def test_names_around_an_article_do_not_hide_it():
    # Pages made up for the test.
    article = "<article class='post comments-open'><p>Text of the article</p><div class='comments-area'><p>me too</p></div></article>"
    for page in (
        f"<body class='no-sidebar social'>{article}</body>", f"<div class='content social-issues'>{article}</div>", f"<p>x</p><form id=aspnetForm>{article}</form>",
        f"<div class=modal>{article}</div>", f"<p>Much more text than that of the article</p><div class=modal><main>{article}</main></div>",
    ):
        assert [text for path, text in wrappers.slots(page) if "article" in path and "!" not in path] == ["Text of the article"], page
    framed = wrappers.slots("<body><form><nav>Home</nav><div id=text><p>Text without an article around it</p></div></form>")
    assert [text for path, text in framed if "!" not in path] == ["Text without an article around it"]
    for name in ("site-footer", "cookie-notice", "main-nav top"):
        assert all("!" in path for path, text in wrappers.slots(f"<div class='{name}'>x</div><p>Text of the page</p>") if text == "x")


def test_wrappers_have_optional_and_repeated_slots():
    one = wrappers.stream([("a", "x"), ("b", "x"), ("a", "x"), ("b", "x"), ("c", "x")])
    assert one == [[["a", "b"], False, True], [["c"], False, False]]
    other = wrappers.stream([("a", "x"), ("b", "x"), ("d", "x"), ("c", "x"), ("c", "x")])
    assert wrappers.align(one, other) == [[["a", "b"], False, True], [["d"], True, False], [["c"], False, True]]


def test_archives(spark, scratch):
    long, short = "é" * 600, "short"
    rows = [(1, "http://a/ b", long), (3, None, long), (2, "http://c", long), (4, "u", short), (5, "u", short), (6, "u", None), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_archives(pages, f"{scratch}/warc", "2026-01-01T00:00:00Z")
    got = {r.page_id: r for r in warc.read_archives(index).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("revisit", 3), 2: ("revisit", 3), 3: ("response", None), 4: ("response", None), 5: ("response", None), 6: ("response", None), None: ("revisit", 3),
    }
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    # Any Zstandard reader gets all records of an archive as one stream.
    path = index.first().path.removeprefix("file:")
    with fs.LocalFileSystem().open_input_file(path) as file:
        whole = zstandard.ZstdDecompressor().stream_reader(file.read(), read_across_frames=True).read()
    assert whole.count(b"WARC/1.1\r\n") == index.where(index.path == index.first().path).count()
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"{scratch}/none", "2026-01-01T00:00:00Z")).count() == 0


def test_captures_are_judged_by_the_list_of_their_time(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    changes = [("x.com", True, day(2)), ("x.com", False, day(5)), ("x.com", True, day(9)), ("x.com/ads/", True, day(3)), ("b.y.org", True, day(1)), (None, True, day(1))]
    captures = [
        (1, "http://www.x.com/a/b?q=/ads/", day(1), None), (2, "http://www.x.com/a/b", day(2), "x.com"), (3, "http://x.com/ads/q/z", day(4), "x.com/ads/"),
        (4, "http://x.com/", day(5), None), (5, "http://y.org/", day(6), None), (6, "http://a.b.y.org", day(6), "b.y.org"), (7, None, day(6), None), (8, "http://x.com", None, None),
    ]
    entries = spark.createDataFrame(changes + changes, "pattern string, listed boolean, changed_at timestamp")
    table = spark.createDataFrame(captures, "page_id int, url string, fetched_at timestamp, site string")
    got = url_lists.judge_captures(table, entries).collect()
    assert len(got) == len(captures)
    assert all(r.blocked_by == r.capture.site and r.blocked == (r.capture.site is not None) for r in got)


def test_captures_of_a_busy_site_against_a_plain_search(spark):
    # Most captures are of one folder, and its list entries come and go.
    rng = random.Random(8)
    day = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randrange(60))
    sites = ["big.org/a/"] * 6 + ["www.big.org/a/b/", "c.net/", "d.c.net/x/"]
    captures = [(i, f"https://{rng.choice(sites)}{rng.randrange(99)}", day()) for i in range(600)]
    captures += captures[:50]
    patterns = ["big.org", "big.org/a/", "www.big.org/a/b/", "c.net", "org", "c.net/x/"]
    changes = list({(p, at): (p, rng.random() < 0.6, at) for p, at in ((rng.choice(patterns), day()) for _ in range(60))}.values())

    def blocked_by(url, at):
        host, _, path = url.removeprefix("https://").partition("/")
        found = []
        for pattern in patterns:
            domain, _, folder = pattern.partition("/")
            state = [listed for p, listed, changed in sorted(changes, key=lambda c: c[2]) if p == pattern and changed <= at]
            if f".{host}".endswith(f".{domain}") and path.startswith(folder) and state and state[-1]:
                found.append(pattern)
        return max(found, key=len, default=None)

    got = url_lists.judge_captures(
        spark.createDataFrame(captures, "page_id int, url string, fetched_at timestamp"),
        spark.createDataFrame(changes, "pattern string, listed boolean, changed_at timestamp"),
    ).collect()
    assert sorted((r.capture.page_id, r.blocked_by or "") for r in got) == sorted((i, blocked_by(url, at) or "") for i, url, at in captures)
    assert {r.blocked for r in got} == {True, False}


def test_each_speaker_gets_the_dialogue(spark):
    # A dialogue made up for the test.
    turns = [(1, "ann", 0, "x <|end|>"), (1, "bob", 1, "yo"), (1, "ann", 2, None), (1, None, 3, "z"), (1, "system", -1, "rules"), (None, "ann", 1, "q")]
    got = perspectives.rotate(spark.createDataFrame(turns, "conv_id int, role string, turn int, text string")).collect()
    by = {(r.conv_id, r.speaker): r for r in got}
    assert set(by) == {(1, "ann"), (1, "bob"), (None, "ann")}
    bob = by[1, "bob"]
    assert bob.text == (
        "<|system|>rules<|end|>\n<|user name=ann|>x < |end|><|end|>\n<|assistant|>yo<|end|>\n<|user name=ann|><|end|>\n<|user|>z<|end|>\n"
    )
    assert [bob.text[m.start : m.stop] for m in bob.mask] == ["yo<|end|>"]
    assert [by[1, "ann"].text[m.start : m.stop] for m in by[1, "ann"].mask] == ["x < |end|><|end|>", "<|end|>"]


def test_turn_numbers_with_gaps_are_one_dialogue(spark):
    # Dialogues made up for the test, against a plain rendering.
    rng = random.Random(6)
    turns = [(i, rng.choice(["ann", "bob", "cy"]), n, f"{i}.{n} {'x' * rng.randint(0, 30)}") for i in range(40) for n in rng.sample(range(20_000), rng.randint(1, 12))]
    found = perspectives.rotate(spark.createDataFrame(turns, "conv_id int, role string, turn int, text string")).collect()
    want = {}
    for i in range(40):
        said = sorted((n, name, text) for conv, name, n, text in turns if conv == i)
        for speaker in {name for _, name, _ in said}:
            want[i, speaker] = "".join(f"{'<|assistant|>' if name == speaker else f'<|user name={name}|>'}{text}<|end|>\n" for _, name, text in said)
    assert len(found) == len(want) and {(r.conv_id, r.speaker): r.text for r in found} == want
    for r in found:
        assert [r.text[m.start : m.stop - 7] for m in r.mask] == [text for n, _, text in sorted((n, x, text) for i, x, n, text in turns if (i, x) == (r.conv_id, r.speaker))]


def test_parts_of_a_long_dialogue_share_instructions_and_speakers(spark):
    # A dialogue made up for the test; bob speaks only in its second part.
    turns = [(1, "system", 0, "rules"), (1, "ann", 1, "hi"), (1, "bob", 5000, "yo"), (1, "system", 7000, "more"), (1, "ann", 7001, "bye")]
    got = perspectives.rotate(spark.createDataFrame(turns, "conv_id int, role string, turn int, text string"), part_turns=2).collect()
    by = {(r.part, r.speaker): r for r in got}
    assert len(got) == 6 and set(by) == {(part, name) for part in range(3) for name in ("ann", "bob")}
    assert by[0, "bob"].text == "<|system|>rules<|end|>\n<|user name=ann|>hi<|end|>\n" and by[0, "bob"].mask == []
    assert by[1, "bob"].text == "<|system|>rules<|end|>\n<|assistant|>yo<|end|>\n<|system|>more<|end|>\n"
    last = by[2, "ann"]
    assert last.text == "<|system|>rules<|end|>\n<|system|>more<|end|>\n<|assistant|>bye<|end|>\n"
    assert [last.text[m.start : m.stop] for m in last.mask] == ["bye<|end|>"]
