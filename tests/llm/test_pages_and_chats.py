"""Web archives, main text of pages, and preference pairs."""

import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from marquee.llm.main_text import main_text, parse_page
from marquee.llm.preferences import format_preferences
from marquee.llm.web_archives import archive_round_trip, stored_members

PAGES = "page_id long, url string, html string, refers_to string, host int"


def test_archives_round_trip_and_revisits(spark):
    long, other = "é" * 600, "x" * 1000
    pages = {1: long, 2: long, 9: long, 3: other, 4: "short", 5: "short", 6: None, 7: "", 8: "y" * 3_000_000}
    table = spark.createDataFrame([(i, f"http://a/\r\n{i}" if i % 2 else None, html, "x", 1) for i, html in pages.items()], PAGES)
    found = {row.page_id: row for row in archive_round_trip(table).collect()}
    for page_id, html in pages.items():
        payload = (html or "").encode()
        row, revisit = found[page_id], page_id in (1, 2)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 9) if revisit else ("response", None))
        assert row.payload is None if revisit else bytes(row.payload) == payload
    assert archive_round_trip(table.limit(0)).count() == 0


def test_repeated_page_ids_give_a_record_each(spark):
    large, other = "x" * 2000, "y" * 2000
    rows = [(1, large), (1, large), (1, other), (2, large), (2, large), (3, other), (3, "short")]
    table = spark.createDataFrame([(i, "http://a/", html, "x", 1) for i, html in rows], PAGES)
    found = sorted((row.page_id, row.payload_digest == hashlib.sha1(large.encode()).hexdigest(), row.refers_to or 0)
                   for row in archive_round_trip(table).collect())
    assert found == [(1, False, 3), (1, True, 2), (1, True, 2), (2, True, 0), (2, True, 0), (3, False, 0), (3, False, 0)]


@pytest.mark.parametrize("wide", [False, True])
def test_stored_members_are_found_in_place(monkeypatch, wide):
    if wide:  # lets the writer use 64-bit directories for small files
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.writestr("first", b"a" * 50)
        package.writestr("packed", b"b" * 500, zipfile.ZIP_DEFLATED)
        package.writestr("second", b"c" * 70)
        package.comment = b"made for the test"
    data = buffer.getvalue()
    members = stored_members(pa.BufferReader(data))
    assert {name: data[one.start:one.start + one.size] for name, one in members.items()} == {"first": b"a" * 50, "second": b"c" * 70}


def texts(spark, pages):
    table = spark.createDataFrame([(i, url, html, "x", 1) for i, (url, html) in enumerate(pages)], PAGES)
    return {row.page_id: row.text for row in main_text(table).collect()}


def test_markup_that_names_itself_furniture_goes(spark):
    page = """<html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body><nav><p>menu</p></nav>
      <header>top</header><div class="cookie-notice">we use cookies</div><article><header><h1>Title &amp; more</h1></header>
      <p><b>one<br>two<p>three   <i>four</i>&nbsp;five<ul><li>six<li>seven</ul><form>mail</form>
      <section id="comments"><p>first!</p></section></article><aside>also</aside><footer>end</footer>"""
    found = texts(spark, [("http://a.org/1", page), ("http://a.org/2", None), (None, ""), ("x", "plain text"), ("x", "<nav>menu</nav>")])
    assert found == {0: "Title & more\n\none two\n\nthree four five\n\nsix\n\nseven", 1: "", 2: "", 3: "plain text", 4: ""}


STORY = "A long story about the sea. " * 20


@pytest.mark.parametrize("html, expected", [
    (f'<div class="layout has-sidebar"><article><p>{STORY}</article><div class="sidebar">links</div></div>', STORY.strip()),
    (f'<form id="aspnetForm"><nav>menu</nav><div><p>{STORY}</div><input></form>', STORY.strip()),
    (f'<div class="content"><p>{STORY}</div><article><p>Read this next</article>', STORY.strip()),
    (f'<div class="sidebar-page"><div><p>{STORY}</div></div><div class="sidebar">links</div>', STORY.strip()),
    (f'<article><p>{STORY}<p class="share-price">Shares rose.</article>', f"{STORY.strip()}\n\nShares rose."),
    (f'<div class="post-comments-closed"><p>{STORY}</div><div class="share">tell others</div>', STORY.strip()),
    (f'<article><p>Short.</article><ol class="comment-list"><li><article><p>{STORY}</article></ol>', "Short."),
    (f'<main><p>Short.</main><div><p>{STORY}</div>', "Short."),
    ("<p>super<wbr>cali <b>fragi</b>listic", "supercali fragilistic")])
def test_names_are_weaker_than_the_share_of_text(spark, html, expected):
    assert texts(spark, [("http://a.org/", html)]) == {0: expected}


def test_unclosed_tags_cost_memory_in_proportion():
    def held(count):
        page = parse_page("<b><i class=x>word<p>" * count + "<div>x" * count)
        return sum(len(block.nodes) for block in page.blocks) + len(page.layouts)

    assert held(8000) < 2.2 * held(4000)


def test_style_tree_cuts_what_a_site_repeats(spark):
    page = '<div class="x"><p>Welcome to our site</p></div><div class="y"><p>story {0}</p><p>more of {0}</p></div><div class="z">all rights</div>'
    found = texts(spark, [("http://a.org/", page.format(i)) for i in range(30)] + [("http://b.org/", page.format("b"))])
    assert all(found[i] == f"story {i}\n\nmore of {i}" for i in range(30))
    assert found[30] == "Welcome to our site\n\nstory b\n\nmore of b\n\nall rights"


def test_equal_articles_stay_on_every_page(spark):
    found = texts(spark, [("http://a.org/", "<nav>m</nav><article><p>same</p></article>")] * 20)
    assert set(found.values()) == {"same"}


def test_copies_of_a_page_are_no_furniture(spark):
    page = '<div class="x"><p>story {0}</p><p>more of {0}</p></div>'
    numbers = [0] * 60 + list(range(1, 13))
    found = texts(spark, [("http://a.org/", page.format(i)) for i in numbers] + [("http://b.org/", page.format(0))] * 40)
    assert [found[i] for i in range(len(found))] == [f"story {i}\n\nmore of {i}" for i in numbers + [0] * 40]


def test_rare_templates_of_a_large_site_are_judged_too(spark):
    page = '<div class="x"><p>Welcome</p></div><div class="y"><p>story {0}</p></div>'
    found = texts(spark, [("http://a.org/", page.format(i)) for i in range(12)] + [("http://a.org/", f"<p>note {i}</p>") for i in range(500)])
    assert all(found[i] == f"story {i}" for i in range(12)) and found[12] == "note 0"


def test_notices_inside_articles_go_and_headings_stay(spark):
    page = '<article><h2>Summary</h2><p>story {0}</p><div class="x"><p>Sign up now</p></div></article>'
    found = texts(spark, [("http://a.org/", page.format(i)) for i in range(20)])
    assert all(found[i] == f"Summary\n\nstory {i}" for i in range(20))


def test_unclosed_and_stray_tags():
    assert [block.text for block in parse_page("<p>a</b></div><td>b<p>c</span> d").blocks] == ["a", "b", "c d"]


TURNS = "conv_id long, turn long, role string, text string, chosen int"


def conversation(conv_id, *turns):
    return [(conv_id, place, role, text, 1) for place, (role, text) in enumerate(turns)]


def test_preferences_share_the_longest_prefix(spark):
    # Made-up chat turns.
    start = [("system", "Be kind."), ("user", "Hi"), ("assistant", "Hello")]
    chosen = conversation(1, *start, ("user", "Bye"), ("assistant", "See you")) + conversation(2, *start) + conversation(3, ("user", None), (None, "x"))
    rejected = conversation(1, *start, ("user", "Bye"), ("assistant", "Go")) + conversation(2, *start) + conversation(4, ("user", "Hi"))
    frames = [spark.createDataFrame(rows + rows[:2], TURNS) for rows in (chosen, rejected)]
    found = {row.conv_id: row for row in format_preferences(*frames).collect()}
    first = found[1]
    assert first.prompt_turns == 4 and first.prompt.count("<|im_start|>") == 4 and first.prompt.endswith("Bye<|im_end|>\n")
    assert [tuple(part) for part in first.chosen] == [("<|im_start|>assistant\n", False), ("See you<|im_end|>", True), ("\n", False)]
    assert [part.text for part in first.rejected if part.learned] == ["Go<|im_end|>"]
    assert found[2].prompt_turns == 3 and found[2].chosen == found[2].rejected == []
    assert found[3].prompt == "" and len(found[3].chosen) == 6 and found[3].rejected == []
    assert found[4].chosen == [] and len(found[4].rejected) == 3
    empty = spark.createDataFrame([], TURNS)
    assert format_preferences(empty, empty).count() == 0
