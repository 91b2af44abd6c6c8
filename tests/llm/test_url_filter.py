"""URL verdicts by stated rules and by rules mined from examples."""

import pytest
from pyspark.sql import functions as F

from tillroll.llm.url_filter import judge_urls, mine_rules, url_tokens

RULES = [("block", "bad.example", "/"), ("allow", "bad.example", "/docs/"), ("block", "shop.example", "/ads/")]


def judge(spark, urls, examples=None, **options):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, tokens string, verdict string")
    examples = spark.createDataFrame(examples or [], "url string, verdict string")
    return {r.page_id: r for r in judge_urls(pages, RULES, examples, **options).collect()}


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://BAD.example/x?y", "bad.example", "/x", "bad.example/", "block"),
    ("http://a.b.bad.example/docs/1#t", "a.b.bad.example", "/docs/1", "bad.example/docs/", "allow"),
    ("http://notbad.example/x", "notbad.example", "/x", None, "allow"),
    ("http://bad.example", "bad.example", "", None, "allow"),
    ("http://shop.example/ADS/1", "shop.example", "/ADS/1", None, "allow"),
    ("x://shop.example/ads/http://other.example/", "shop.example", "/ads/http://other.example/", "shop.example/ads/", "block"),
    ("bad.example/x", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"), ("http://\nÉ.example/é", "\nÉ.example", "/é", None, "allow"),
])
def test_stated_rules(spark, url, host, path, rule, verdict):
    (found,) = judge(spark, [url]).values()
    assert (found.host, found.path, found.rule, found.verdict) == (host, path, rule, verdict)


def test_mined_rules_judge_other_sites(spark):
    examples = [(f"http://s{i}.example/{'casino' if i % 2 else 'news'}/{i}?ref={i}", "block" if i % 2 else "allow") for i in range(200)]
    found = judge(spark, ["http://new.test/casino/9", "http://new.test/news/", "http://new.test/about", "http://bad.example/news/1"], examples, min_support=0.05)
    assert [found[i].verdict for i in range(4)] == ["block", "allow", "allow", "block"]
    assert found[0].mined_rule == "folder casino" and found[2].mined_rule is None and found[3].mined_rule is None


def test_rules_keep_to_support_and_confidence_and_are_not_redundant(spark):
    rows = [(["a", "b"], "block")] * 9 + [(["a"], "allow")] + [(["b", "c"], "allow")] * 9 + [(["d"], "block")]
    rules = mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), min_support=0.1, min_confidence=0.95)
    # "a" alone is right in nine of ten cases only; "b" and "c" say no more than "c".
    assert sorted((r.antecedent, r.verdict, r.rarest) for r in rules.collect()) == [(["a", "b"], "block", "a"), (["c"], "allow", "c")]


def test_tokens_leave_out_numbers(spark):
    (row,) = spark.createDataFrame([("http://a.b.example/en/12/34.html?page=2&ref=x#top",)], "url string").select(url_tokens(F.col("url")).alias("t")).collect()
    assert sorted(row.t) == ["ending html", "folder en", "host a.b.example", "host b.example", "host example", "parameter page", "parameter ref"]
