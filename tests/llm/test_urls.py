"""Url rules, word segmentation and the verdicts of the model on made-up urls."""

from collections import Counter
from math import log
from urllib.parse import urlsplit

from pytest import approx

from tabfit.llm import urls


def test_segmentation_finds_the_most_probable_words():
    counts = {"free": 50, "casino": 5, "win": 20, "in": 90, "a": 90, "no": 40, "cas": 1}
    assert urls.best_words("freecasinowin", counts, 1000) == ["free", "casino", "win"]
    assert urls.best_words("zzq", counts, 1000) == ["zzq"]
    assert urls.best_words("", counts, 1000) == []


def test_rules_and_model(spark):
    odd = [
        (1, "HTTP://A.Example.COM/en/x?y#z"), (2, "https://www.example.com/en/1"), (3, "http://b.net/es/"), (4, "x.com/"),
        (5, None), (6, "http://notcom/"), (7, "http://com"), (8, "ftp://z.com?u=http://q.net/es/"), (9, "http://b.net/ES/"),
    ]
    html = "<p>free garden casino win train</p><script>var x</script>"
    pages = spark.createDataFrame([(i, u, html) for i, u in odd], "page_id long, url string, html string")
    got = {r.page_id: r for r in urls.judge(pages).collect()}
    assert len(got) == pages.count()
    assert [tuple(got[i])[1:4] for i in range(1, 10)] == [
        ("a.example.com", "/en/x", "example.com/en/"), ("www.example.com", "/en/1", "www.example.com/en/"),
        ("b.net", "/es/", "net/es/"), ("", "", None), ("", "", None), ("notcom", "/", None), ("com", "", None),
        ("z.com", "", None), ("b.net", "/ES/", None),
    ]
    assert [got[i].verdict for i in (1, 2, 3)] == ["block", "allow", "block"]
    assert urls.judge(pages.limit(0)).count() == 0
    assert {r.verdict for r in urls.judge(pages, []).collect()} == {"allow"}


def test_odds_equal_a_plain_count(spark):
    rules = [("bad.org/", "block"), ("good.org/", "allow")]
    taught = [(["free", "casino", "bad", "org"], ["bonus", "0"], "http://freecasino.bad.org/bonus/1")] * 7
    taught += [(["garden", "good", "org"], ["news", "free"], "http://garden.good.org/news/free")] * 12
    asked = [
        (["casino", "win", "de"], ["bonus"], "http://casinowin.de/bonus"), (["garden", "free", "de"], [], "http://gardenfree.de"),
        (["casino", "garden", "de"], ["new"], "http://casinogarden.de/new"), ([], [], None),
    ]
    html = "free casino garden bad good org win de " * 3
    ids = [None, 5, 5] + list(range(100))  # missing and repeated ones
    rows = [(i, u, html) for i, (_, _, u) in zip(ids, taught + asked + asked)]
    found = urls.judge(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()
    assert len(found) == len(rows)

    seen = {"block": Counter(), "allow": Counter()}
    mark = lambda host, path: [f"host {w}" for w in host] + [f"path {w}" for w in path]
    for host, path, url in taught:
        seen["block" if "bad.org" in url else "allow"].update(mark(host, path))
    known = set(seen["block"]) | set(seen["allow"])
    chance = lambda word, side: (seen[side][word] + 1) / (seen[side].total() + len(known))
    for host, path, url in taught + asked:
        odds = log(8 / 13) + sum(log(chance(w, "block") / chance(w, "allow")) for w in mark(host, path) if w in known)
        got = [r for r in found if (r.host, r.path) == (urlsplit(url or "").netloc, urlsplit(url or "").path)]
        assert got and all(r.log_odds == approx(odds) for r in got)
        assert {r.verdict for r in got} == {"block" if odds > 0 else "allow"}
