from vintagelake.llm.urls import Rule, url_verdicts

RULES = [Rule("allow", "com", "/"), Rule("block", "shop.com", "/en/"), Rule("block", "net", "/ads/")]


def test_rules_and_parts(spark):
    urls = [None, "", "no scheme", "HTTP://Www.Shop.COM/en/x?q#f", "http://shop.com", "http://shop.com/EN/",
            "x://notshop.com/en/", "http://a.net/ads/", "a://b.net?x=://c.com/", "ftp://É.com/a\nb#c"]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(3, urls[3], "x")],
                               "page_id long, url string, verdict string")
    rows = url_verdicts(df, RULES).collect()
    assert len(rows) == len(urls) + 1
    got = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in rows}
    assert got == {0: ("", "", None), 1: ("", "", None), 2: ("", "", None),
                   3: ("www.shop.com", "/en/x", "shop.com/en/"), 4: ("shop.com", "", None),
                   5: ("shop.com", "/EN/", "com/"), 6: ("notshop.com", "/en/", "com/"),
                   7: ("a.net", "/ads/", "net/ads/"), 8: ("b.net", "", None), 9: ("É.com", "/a\nb", "com/")}
    assert {r["page_id"]: r["verdict"] for r in rows if r["rule"]} == {
        3: "block", 5: "allow", 6: "allow", 7: "block", 9: "allow"}


def test_models_separate_urls_without_rule(spark):
    rows = [(i, f"http://news{i}.com/article/{i}") for i in range(200)]
    rows += [(1000 + i, f"http://x{i}.net/ads/casino-win-{i}") for i in range(100)]
    rows += [(2000 + i, f"http://news{i}.org/article/{i}") for i in range(20)]
    rows += [(3000 + i, f"http://q{i}.org/casino-win-{i}") for i in range(20)]
    df = spark.createDataFrame(rows, "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in url_verdicts(df, RULES).collect()}
    assert [got[2000 + i] for i in range(20)] == ["allow"] * 20
    assert [got[3000 + i] for i in range(20)] == ["block"] * 20


def test_no_urls(spark):
    assert url_verdicts(spark.createDataFrame([], "page_id long, url string"), RULES).collect() == []
