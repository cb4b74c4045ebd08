"""Benchmark passages, quality scores, URL verdicts and the pipeline."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import decontamination
from marquee.llm.quality import good_documents, quality_scores
from marquee.llm.url_filter import Rule, absolute_url, filter_urls
from tests.conftest import data_dir


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def passages(docs, items):
    """Brute force: hit words and found items of each document."""
    found = {}
    for doc_id, text in docs:
        own, hit, names = words(text), set(), set()
        for name, item in items:
            item = words(item)
            size = min(10, len(item))
            for start in range(len(item) - size + 1 if size else 0):
                for at in range(len(own) - size + 1):
                    if own[at:at + size] == item[start:start + size]:
                        hit.update(range(at, at + size))
                        names.add(str(name))
        found[doc_id] = (len(own), len(hit), sorted(names))
    return found


@pytest.mark.parametrize("block_chars", [decontamination.BLOCK_CHARS, 200])
def test_benchmark_matches_equal_brute_force(spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    rng = random.Random(2)
    # Made-up texts from very few words, so that passages repeat and overlap.
    text = lambda size: " ".join(rng.choice(["a", "b", "É", "c9"]) for _ in range(size))
    items = [(i, text(rng.choice([12, 14, 30]))) for i in range(12)] + [(90, "c9, c9 - b É"), (91, ""), (92, None), (7, text(11))]
    docs = [(i, text(rng.randrange(120))) for i in range(40)]
    docs += [(100 + i, f"x {items[i][1].upper()}! y") for i in range(5)] + [(200, None), (201, ""), (202, items[0][1][:-2])]
    table = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, items string").repartition(3)
    benchmark = spark.createDataFrame([(*row, 1) for row in items], "item_id long, text string, doc_id int")
    expected = passages(docs, items)
    found = decontamination.benchmark_matches(table, benchmark).collect()
    assert {row.doc_id: (row.n_words, row.n_hit, row["items"]) for row in found} == expected
    assert all(row.n_hit == sum(end - start for start, end in zip(row.spans[::2], row.spans[1::2])) for row in found)
    clean = decontamination.without_benchmark_text(table, benchmark)
    assert clean.columns == table.columns
    assert {row.doc_id for row in clean.collect()} == {doc_id for doc_id, (_, hits, _) in expected.items() if not hits}


def test_longest_match_has_its_place(spark):
    docs = spark.createDataFrame([(1, "p q a b c d e f g h i j k l m r")], "doc_id long, text string")
    item = spark.createDataFrame([(1, "z a b c d e f g h i j k l m n")], "item_id long, text string")
    row = decontamination.benchmark_matches(docs, item).first()
    assert (row.longest_match, row.longest_at, row.spans) == (13, 2, [2, 15])


def test_no_benchmark_finds_nothing(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(row.n_words, row.n_hit) for row in decontamination.benchmark_matches(docs, none).collect()] == [(3, 0)]


def test_quality_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.1"), "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir("sf0.1"), "labels.parquet"))
    scored = quality_scores(docs, labels).where("held_out").join(labels, "doc_id").collect()
    right = [row.predicted == row.quality for row in scored]
    good = [row.predicted for row in scored if row.quality == 1]
    assert len(right) > 300 and sum(right) / len(right) > 0.97 and sum(good) / len(good) > 0.99


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, 0.5), (2, "", 0, 0.5), (3, "word", 4, 0.5)], "doc_id long, text string, n_chars long, score double")
    none = spark.createDataFrame([], "doc_id long, quality int")
    scored = quality_scores(docs, none).collect()
    assert len(scored) == 3 and all(0 <= row.score <= 1 for row in scored)
    assert quality_scores(docs.limit(0), none).count() == 0
    assert good_documents(docs, none).columns == docs.columns


RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block")]


def verdicts(spark, pages):
    table = spark.createDataFrame([(*page, "x") for page in pages], "page_id long, url string, html string, host string")
    return {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in filter_urls(table, RULES).collect()}


def test_longest_rule_wins_on_host_and_path(spark):
    found = verdicts(spark, [
        (1, "http://WWW.Example.NET/en/1?q=/x", None), (2, "https://a.example.net/fr/#en/", ""), (3, "http://notexample.com/de/", None),
        (4, "x.net/en/", None), (5, None, None), (6, "http://example.com", None), (7, "http://b.net", None)])
    assert found == {
        1: ("www.example.net", "/en/1", "example.net/en/", "allow"), 2: ("a.example.net", "/fr/", "net/", "block"),
        3: ("notexample.com", "/de/", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("example.com", "", None, "allow"), 7: ("b.net", "", None, "allow")}


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    canonical = '<link href="{}" rel="canonical">'
    found = verdicts(spark, [
        (1, "http://mirror.org/a?x=1", canonical.format("http://bad.net/a")), (2, "http://bad.net/a", None),
        (3, "https://www.mirror.org/a.html#top", None), (4, "http://other.org/a", None),
        (5, "http://twin.org/b", canonical.format("http://bad.net/b")), (6, "http://bad.net/b", None),
        (7, "http://example.net/en/b", '<meta http-equiv="refresh" content="0; url=http://twin.org/b/">'),
        (8, "https://www.mirror.org/a.html?x=1#top", None), (9, "http://mirror.org/a?x=2", None)])
    assert {page: verdict for page, (*_, verdict) in found.items()} == {
        1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "block", 7: "allow", 8: "block", 9: "allow"}


def test_blocked_targets_count_without_a_row_of_their_own(spark):
    links = [
        '<link rel="canonical" href="http://bad.net/x">', "<base href='http://bad.net/y/'><link rel=canonical href=../x?p=1>",
        '<link rel="canonical" href=" //bad.net/x ">', """<meta http-equiv="refresh" content="0; url='http://bad.net/x'">""",
        "<META content='3;HTTP://bad.net/x' http-equiv=Refresh>", '<meta http-equiv="refresh" content="0;url=&#39;http:&#x2F;/bad.net/&#39;">']
    found = verdicts(spark, [(i, f"http://mirror{i}.org/", html) for i, html in enumerate([*links, None])])
    assert [found[i][-1] for i in range(len(found))] == ["block"] * len(links) + ["allow"]


def test_links_in_comments_and_scripts_are_none(spark):
    link = '<link rel="canonical" href="http://bad.net/x">'
    shells = ["<!-- {} -->", "<!-- {}", "<script>var t='{}'</script>", "<SCRIPT type=x>'{}'</SCRIPT >", "<style>/*{}*/</style>", "<title>{}</title>",
              "<!-- a --> {} <!-- b -->", "<script></script>{}<script></script>"]
    found = verdicts(spark, [(i, f"http://mirror{i}.org/", shell.format(link)) for i, shell in enumerate(shells)])
    assert [found[i][-1] for i in range(len(shells))] == ["allow"] * 6 + ["block"] * 2


def test_verdicts_equal_a_search_over_links(spark):
    """Made-up sites whose pages name each other as their own address, judged by walking over the links."""
    draw = random.Random(12)
    hosts = [f"h{i}.org" for i in range(25)] + ["bad.net", "worse.net", "example.net"]
    site = lambda: f"http://{draw.choice(['', 'www.'])}{draw.choice(hosts)}/{draw.choice(['en', 'fr'])}/{draw.randrange(3)}{draw.choice(['', '/', '.html'])}"
    pages = [(i, site(), site() if draw.random() < 0.35 else None) for i in range(160)]
    plain = lambda url: re.sub(r"(/|\.html)$", "", url.removeprefix("http://").removeprefix("www."))

    def rule(url):
        host, path = url.removeprefix("http://").split("/", 1)
        if not host.endswith(".net"):
            return None
        return "allow" if host.removeprefix("www.") == "example.net" and path.startswith("en/") else "block"

    near = {}
    for _, url, target in pages:
        near.setdefault(plain(url), set())
        if target:
            near[plain(url)].add(plain(target))
            near.setdefault(plain(target), set()).add(plain(url))
    own = {}
    for url in {url for _, *urls in pages for url in urls if url}:
        own.setdefault(plain(url), set()).add(rule(url))

    def verdict(url):
        reached, waiting = set(), [plain(url)]
        while waiting:
            one = waiting.pop()
            if one not in reached:
                reached.add(one)
                waiting += near[one]
        found = set().union(*(own[one] for one in reached))
        return rule(url) or ("block" if "block" in found and "allow" not in found else "allow")

    found = verdicts(spark, [(i, url, target and f'<link rel="canonical" href="{target}">') for i, url, target in pages])
    assert {i: row[-1] for i, row in found.items()} == {i: verdict(url) for i, url, _ in pages}
    assert len({(rule(url), verdict(url)) for _, url, _ in pages}) == 4


def test_links_resolve_as_in_a_browser(spark):
    base = "http://a.org/b/c.html?q=1#f"
    expected = {
        "//x.net/d": "http://x.net/d", "/d?p#f": "http://a.org/d?p", "d.html": "http://a.org/b/d.html", "?p=/../2": "http://a.org/b/c.html?p=/../2",
        "../../e/./f/..": "http://a.org/e/", "https://y.net": "https://y.net", "mailto:a@b": None, "#top": None, " ./ ": "http://a.org/b/"}
    table = spark.createDataFrame([(link, base) for link in expected] + [("d", "http://a.org")], "link string, base string")
    found = table.select("link", absolute_url(F.col("link"), F.col("base"))).collect()
    assert dict(map(tuple, found)) == expected | {"d": "http://a.org/d"}


def test_pipeline_keeps_clean_documents_once(spark):
    root = data_dir("odd")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(root, "labels.parquet"))
    kept = corpus_pipeline.run(spark, root)
    assert kept.groupBy("doc_id").count().where("count > 1").count() == 0
    assert 0.6 * docs.count() < kept.count() < docs.count()
    rejected = quality_scores(docs, labels).where("predicted = 0")
    assert rejected.count() > 50 and kept.join(rejected, "doc_id").count() == 0
    texts = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    assert kept.join(texts, "doc_id").where("digest <> decoded_sha256").count() == 0
