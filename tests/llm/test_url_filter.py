import random

from fareline.llm.url_filter import Rule, fit_url_model, judge_urls, labelled_by_rules

RULES = [Rule("com/", "allow"), Rule("example.com/en/", "block"), Rule("www.example.com/en/", "allow"), Rule("net/es/", "block")]


def test_longest_rule_wins(spark):
    cases = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"), "HTTP://Www.Example.COM/en/1?q#f": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "x://m.example.com/en/?a": ("m.example.com", "/en/", "example.com/en/", "block"), "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"), "http://a.com?b/": ("a.com", "", None, "allow"), "net/es/": ("", "", None, "allow"),
        "http://net/es/a\nb": ("net", "/es/a\nb", "net/es/", "block"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(cases)], "page_id long, url string, host int")
    got = judge_urls(pages, RULES, None).orderBy("page_id").collect()
    assert [tuple(r)[1:5] for r in got] == list(cases.values())


def test_model_recognises_held_out_addresses(spark):
    rng = random.Random(1)
    url = lambda part, top: f"http://{part}{rng.randrange(10**6)}.{top}/{rng.choice(['shop', 'news'])}/{rng.randrange(99)}"
    make = lambda n: [(i, url("casino", "org") if i % 2 else url("school", "org")) for i in range(n)]
    table = lambda rows: spark.createDataFrame(rows, "page_id long, url string")
    train = make(60)
    rules = [Rule(f"{u.split('/')[2]}/", "block" if i % 2 else "allow") for i, u in train]
    model = fit_url_model(labelled_by_rules(table(train), rules))
    got = judge_urls(table(make(200)), [], model).collect()
    assert sum((r.verdict == "block") == bool(r.page_id % 2) for r in got) >= 195
    assert "Python" not in judge_urls(table(train), rules, model)._jdf.queryExecution().toString()


def test_no_labels_allow_everything(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert fit_url_model(labelled_by_rules(pages, RULES)) is None
    assert judge_urls(pages, RULES, None).count() == 0
