"""Boilerplate of small and large sites, and the lines of a page."""

import random
from collections import Counter
from html import unescape

from pyspark.sql import functions as F

from railfeed.llm.line_dedup import drop_site_boilerplate, page_lines


def test_menus_of_small_sites_go(spark):
    rows = [(host, ["Menu", f"own {i}"]) for host, n in (("four", 4), ("three", 3)) for i in range(n)]
    rows += [("twice", ["Same", "page"])] * 2
    out = drop_site_boilerplate(spark.createDataFrame(rows, "host string, lines array<string>")).collect()
    assert {(r.host, r.n_removed) for r in out} == {("four", 1), ("three", 1), ("twice", 0)}


def test_equals_plain_counts(spark):
    rng = random.Random(6)
    hosts = ["large"] * 8 + ["b", "c", None]
    rows = [(k, rng.choice(hosts), [rng.choice("aaaaAAbbcdefghijKLMNOP") * 2 for _ in range(rng.randrange(4))]) for k in range(400)]
    rows += rows[:5]
    pages = Counter(host for _, host, _ in rows)
    holding = Counter((host, x) for _, host, lines in rows for x in {line.lower() for line in lines})
    often = {k for k, n in holding.items() if k[0] and n >= 3 and n > 0.2 * pages[k[0]]}
    expected = [(k, host, [x for x in lines if (host, x.lower()) not in often]) for k, host, lines in rows]
    out = drop_site_boilerplate(spark.createDataFrame(rows, "id long, host string, lines array<string>")).collect()
    assert sorted(map(repr, expected)) == sorted(repr((r.id, r.host, r.lines)) for r in out)
    assert any(r.n_removed for r in out)
    assert drop_site_boilerplate(spark.createDataFrame([], "id long, host string, lines array<string>")).count() == 0


def test_character_references_are_decoded(spark):
    lines = ["a &amp; b", "&lt;p&gt; &#39;x&#x27;", "caf&eacute; &#128512;", "&amp;lt; & &nosuch; &#0; &#xD800; R&D", "&quot;"]
    html = "".join(f"<p>{x}</p>" for x in lines) + "<p>&nbsp;</p>"
    found = spark.createDataFrame([(html,)], "html string").select(page_lines(F.col("html"))).first()[0]
    kept = lines[3].replace("&amp;", "&")
    assert found == [*map(unescape, lines[:3]), kept, '"']
