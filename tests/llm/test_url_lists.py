import random
import re
from datetime import datetime

from cohortkit.llm.url_lists import check_captures


def day(n):
    return datetime(2024, 1, n) if n else None


def test_entries_hold_between_their_dates(spark):
    entries = spark.createDataFrame(
        [("bad.example", "add", day(5)), ("bad.example", "remove", day(10)), ("bad.example", "add", day(20)), ("bad.example", "add", day(20)),
         ("site.example/ads", "add", day(3)), ("both.example", "add", day(4)), ("both.example", "remove", day(4)), (None, "add", day(1)), ("x.example", "add", None)],
        "pattern string, action string, dated timestamp")
    cases = [("http://bad.example/", 4, False), ("http://bad.example/", 5, True), ("HTTPS://user@WWW.Bad.example:8080?q=1", 9, True), ("http://bad.example", 10, False),
             ("http://bad.example/a/b", 25, True), ("http://notbad.example/", 25, False), ("http://site.example/ads/1.html", 6, True), ("http://site.example/adsense", 6, False),
             ("http://both.example/", 9, False), ("no url", 9, False), ("", 9, False), (None, 9, False), ("http://bad.example/", None, False), ("http://x.example", 9, False),
             ("http://bad.example/", 5, True), ("http://bad.example/" + "a/" * 300, 6, True)]
    captures = spark.createDataFrame([(i, u, day(d), "old") for i, (u, d, _) in enumerate(cases)], "page_id long, url string, fetched_at timestamp, pattern string")
    found = {r.page_id: r.blocked for r in check_captures(captures, entries).collect()}
    assert found == {i: blocked for i, (_, _, blocked) in enumerate(cases)}
    assert check_captures(captures, entries.limit(0)).where("blocked").count() == 0
    assert check_captures(captures.limit(0), entries).count() == 0


def parts(url):
    found = re.match(r"(?:[a-z]+://)?(?:[^/?#@]*@)?([^/?#:]+)(?::\d*)?([^?#]*)", url, re.I)
    return found[1].lower().strip(".").split("."), [p for p in found[2].split("/") if p]


def covers(entry, url):
    (host, path), (own_host, own_path) = parts(entry), parts(url)
    return own_host[-len(host):] == host and own_path[:len(path)] == path


def test_matches_plain_version_however_entries_are_written(spark):
    draw = random.Random(4)
    hosts, ends = ["a.example", "B.a.example", "c.Example.", "example", "a.example:80"], ["", "/", "/x", "/x/", "//x/y", "/X"]
    listed = [(draw.choice(["", "http://", "HTTPS://"]) + draw.choice(hosts) + draw.choice(ends), draw.choice(["add", "add", "remove"]), day(draw.randrange(1, 29))) for _ in range(25)]
    urls = [(i, draw.choice(["http://", "https://me@"]) + draw.choice(["", "www."]) + draw.choice(hosts) + draw.choice(ends) + draw.choice(["", "?q=/x", "#x"]), day(draw.randrange(1, 29))) for i in range(300)]

    def blocked(url, at):
        last = {}
        for entry, action, dated in sorted(listed, key=lambda e: (e[2], e[1] == "remove")):
            if dated <= at and covers(entry, url):
                last[str(parts(entry))] = action
        return "add" in last.values()

    found = check_captures(spark.createDataFrame(urls, "page_id long, url string, fetched_at timestamp"), spark.createDataFrame(listed, "pattern string, action string, dated timestamp"))
    assert {r.page_id: r.blocked for r in found.collect()} == {i: blocked(u, at) for i, u, at in urls}
