"""Quality rules, URL verdicts and shards: counts and verdicts against plain Python."""

import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dinegrid.llm import quality_rules, sharding, url_filters
from dinegrid.llm.jobs import SITE_RULES


@pytest.fixture(params=["corpus", "documents"])
def docs(request):
    return request.getfixturevalue(request.param)


def measure(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_and_base_rules(docs):
    rows = quality_rules.judge(quality_rules.measures(docs)).collect()
    assert len(rows) == docs.count()
    for r in rows:
        n, chars, symbols, lines, repeated = measure(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, lines, repeated)
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n)
        assert r.kept == (not r.base_failed and not r.reasons)


def test_cutoffs_adapt_to_the_group(spark):
    """Tables full of bars are normal for one source and stand out in another."""
    plain, table = "some plain words go on " * 3, "cell | " * 12
    text = lambda i, body: " ".join(f"{w}{i}{k}" if w.isalpha() else w for k, w in enumerate((body * 5).split()))
    rows = [(i, text(i, plain), "en", "blog") for i in range(300)] + [(1000 + i, text(i, table), "en", "data") for i in range(300)]
    rows += [(5000, text(5, table), "en", "blog"), (5001, text(5, table), None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    out = {r.doc_id: r for r in quality_rules.judge(quality_rules.measures(df)).collect()}
    assert [i for i, r in out.items() if not r.kept and i < 5000] == []
    assert out[5000].reasons == ["symbol_share"] and not out[5000].base_failed


def test_rules_on_an_empty_table(corpus):
    assert quality_rules.judge(quality_rules.measures(corpus.where("doc_id < 0"))).count() == 0


URLS = [
    None, "", "no scheme.com/en/", "http://example.com/en/1", "HTTP://WWW.Example.COM/en/1", "https://a.www.example.com/en/", "https://example.com/EN/1",
    "https://example.com", "https://example.com?x=/en/", "https://badexample.com/en/1", "http://x.net/es/1", "http://net/fr/", "http://x.net/fr", "http://a.com.net/es/",
    "://com/", "http://com/x://y.net/es/", "http://x.org/http://example.com/en/", "http://é.example.com/en/ü#x", "http://x.com:80/", "http://casino-win.org/", "http://a.net\n/es/",
]


def judged(url):
    m = re.match(r"([^:]|:(?!//))*://([^/?#]*)([^?#]*)", url or "")
    host, path = ("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in m[2]), m[3]) if m else ("", "")
    best = None
    for rule in SITE_RULES:
        at, _, rest = rule.rule.partition("/")
        if (host == at or host.endswith(f".{at}")) and path.startswith(f"/{rest}") and (best is None or len(rule.rule) > len(best.rule)):
            best = rule
    return host, path, best and best.rule, best.verdict if best else "allow"


def test_site_rules(spark, sf001):
    pages = spark.createDataFrame([(i, u, "taken") for i, u in enumerate(URLS + URLS[:5])], "page_id long, url string, host string")
    pages = pages.unionByName(spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url", F.lit("taken").alias("host")))
    out = url_filters.judge_urls(pages, url_filters.rule_table(spark, SITE_RULES)).collect()
    assert len(out) == pages.count()
    for r in out:
        assert (r.host, r.path, r.rule, r.verdict) == judged(r.url), r.url


def test_pattern_rules_come_after_site_rules(spark):
    rules = SITE_RULES + [url_filters.host_word_rule("casino-win", "block"), url_filters.Rule("digits", "[0-9]{5}", [], "block", False)]
    pages = spark.createDataFrame([(u,) for u in ("http://casino-win.org/", "http://casino-win.com/", "http://a.org/12345", "http://casino-winner.org/")], "url string")
    out = {r.url: (r.verdict, r.rule, r.pattern_rule) for r in url_filters.judge_urls(pages, url_filters.rule_table(spark, rules)).collect()}
    assert out == {"http://casino-win.org/": ("block", None, "casino-win"), "http://casino-win.com/": ("allow", "com/", None),
                   "http://a.org/12345": ("block", None, "digits"), "http://casino-winner.org/": ("allow", None, None)}


@pytest.mark.parametrize("shards", [1, 7, 24])
def test_shards(spark, shards):
    """Near-equal bytes, gapless places, and equal texts side by side."""
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same text").otherwise(F.col("id").cast("string")).alias("text"),
                                    (10 + F.col("id") % 50).alias("size"), F.lit("taken").alias("slot"))
    out = sharding.shard_rows(rows, shards, "size", ["text"], ["doc_id"]).collect()
    assert sorted(r.doc_id for r in out) == list(range(6000))
    size, slots, where = Counter(), defaultdict(list), defaultdict(set)
    for r in out:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        where[r.text].add(r.shard)
    assert sorted(size) == list(range(shards))
    assert max(size.values()) - min(size.values()) <= 0.02 * sum(size.values()) / shards + 60
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    same = sorted(where["same text"])  # a third of all rows: it has to span shards, but only neighbours
    assert len(same) <= shards // 3 + 2 and same == list(range(same[0], same[-1] + 1))


def test_shards_of_odd_rows(corpus):
    rows = corpus.select("doc_id", "text", F.octet_length("text").alias("size"), "shard", F.lit(zlib.crc32(b"x")).alias("slot"))
    assert sharding.shard_rows(rows, 4, "size", ["text"], ["doc_id"]).count() == corpus.count()
    assert sharding.shard_rows(rows.where("doc_id < 0"), 4, "size", ["text"], ["doc_id"]).count() == 0
