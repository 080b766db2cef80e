"""Template lines on hosts of different sizes."""

from railfeed.llm.quality import judge_documents


def test_template_lines_are_found_on_hosts_of_every_size(spark):
    menu = "home news sport weather travel money contact about help login search"
    rows = []
    for host, size, holders in (("small", 12, 4), ("large", 12_000, 55), ("few", 12, 2)):
        for k in range(size):
            own = " ".join(f"{chr(97 + k % 26)}{chr(97 + k // 26 % 26)}{chr(97 + k // 676)}{c}" for c in "abcdefghijkl")
            # made-up pages: those with the menu have hardly any text of their own
            rows.append((k, f"{menu}\n{own[:7]}" if k < holders else own, host))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    verdicts = judge_documents(docs).where("not kept")
    assert verdicts.count() == 4 + 55
