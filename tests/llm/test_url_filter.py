import random
import re
from urllib.parse import urldefrag, urljoin, urlsplit

import pytest

from airstrata.llm import queries
from airstrata.llm.url_filter import (
    infer_redirect_links,
    extract_declared_links,
    apply_url_rules,
    create_rule_table,
)
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    sorted_tuples,
    reference_connected_components,
    table,
    with_clashing_columns,
)


def run_url_filter(spark, urls, rules, links=()):
    pages_df = with_clashing_columns(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )
    edges_df = spark.createDataFrame(list(links), "source string, target string")
    return apply_url_rules(pages_df, create_rule_table(spark, rules), edges_df)


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
        (
            "HTTP://A.Example.COM/en/?x#y",
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://b.www.example.com/en/1",
            "b.www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("://net/es/\n://x", "net", "/es/\n://x", "net/es/", "block"),
        ("a#b?c://É.net/fr/", "É.net", "/fr/", "net/fr/", "block"),
        (
            "http://" + "a." * 50_000 + "net/fr/",
            "a." * 50_000 + "net",
            "/fr/",
            "net/fr/",
            "block",
        ),
        ("http:///es/", "", "/es/", None, "allow"),
        *[("example.com/en/", "", "", None, "allow"), ("", "", "", None, "allow")],
        *[(None, "", "", None, "allow")] * 2,
    ]
    result_df = run_url_filter(spark, [row[0] for row in expected], queries.URL_RULES)
    assert sorted_tuples(
        result_df.select("url", "host", "path", "rule", "verdict").collect()
    ) == sorted_tuples(expected)
    assert_clashing_columns_preserved(result_df)


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    rules = [
        ("block", "BAD.test", None),
        ("allow", "good.test", "/"),
        ("block", "good.test", "/"),
    ]
    rules += [("block", None, "/")]
    hops = [f"http://hop.test/{i}" for i in range(20)]
    links = [
        *zip(hops, hops[1:]),
        (hops[-1], "http://bad.test/unlisted"),
        (hops[3], "http://good.test/"),
        ("http://good.test/#top", "http://behind.test/"),
        ("http://loop.test/a", "http://loop.test/b"),
        ("http://loop.test/b", "http://loop.test/a"),
        *[(None, "http://bad.test/"), ("no url", "http://bad.test/")],
    ]
    expected = [
        *[
            (url, "block", "http://bad.test/unlisted")
            for url in ("http://HOP.test/0#part", "http://behind.test/")
        ],
        *[
            (url, "allow", None)
            for url in (
                "http://good.test/",
                "http://loop.test/a",
                hops[0] + "?x",
                None,
                "no url",
            )
        ],
        ("http://bad.test", "block", None),
    ]
    result_df = run_url_filter(spark, [row[0] for row in expected], rules, links)
    assert sorted_tuples(
        result_df.select("url", "verdict", "blocked_by").collect()
    ) == sorted_tuples(expected)


def test_handles_empty_input_and_empty_rules(spark):
    assert run_url_filter(spark, [], queries.URL_RULES).count() == 0
    assert run_url_filter(spark, ["http://a.test/"], []).first().verdict == "allow"


@pytest.mark.parametrize(
    ("html", "targets"),
    [
        (
            '<link rel="canonical" href="http://b.test/x?a=1&amp;b=2">',
            ["http://b.test/x?a=1&b=2"],
        ),
        ("<link rel=icon href=i><LINK HREF='/y' REL=Canonical>", ["https://a.test/y"]),
        (
            '<meta http-equiv="refresh" content="0; URL=z"><link rel=canonical href=//c.test>',
            ["https://a.test/d/z", "https://c.test"],
        ),
        ('<meta http-equiv="refresh" content="30"><a rel=canonical href=x>', []),
        (
            '<link rel=canonical href="../es/./1?up=../x">',
            ["https://a.test/es/1?up=../x"],
        ),
        ('<link rel=canonical href="../../../a/.b/..">', ["https://a.test/a/"]),
        (
            "<!-- <link rel=canonical href=old>\n--><link rel=canonical href=new>",
            ["https://a.test/d/new"],
        ),
        (
            "<script>'<link rel=canonical href=x>'</script><!-- <link rel=canonical href=y>"
            + " " * 100_000,
            [],
        ),
        ('<noscript><meta http-equiv=refresh content="0; url=/plain"></noscript>', []),
        (None, []),
    ],
)
def test_extracts_canonical_and_meta_refresh_links(spark, html, targets):
    pages_df = spark.createDataFrame(
        [("https://a.test/d/page?q", html)], "url string, html string"
    )
    assert (
        sorted(row.target for row in extract_declared_links(pages_df).collect())
        == targets
    )


def test_infers_redirects_to_normalized_urls(spark):
    urls = [
        "http://WWW.a.test/x/?utm_source=s&id=1&ref=r#top",
        "https://m.test/?ref=x",
        "ftp://a.test/",
        None,
    ]
    links_df = infer_redirect_links(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )
    assert [row.target for row in links_df.collect()] == [
        "https://a.test/x?id=1",
        "https://m.test/",
    ]


def reference_url_verdicts(urls, links):
    """Return the expected (rule, verdict) for each URL under URL_RULES, using the given links plus inferred redirects."""

    def match_longest_rule(url):
        parts = urlsplit(url)
        matches = [
            (len(host + path), host + path, action)
            for action, host, path in queries.URL_RULES
            if f".{parts.netloc}".endswith(f".{host}") and parts.path.startswith(path)
        ]
        return max(matches, default=(0, None, None))[1:]

    def normalize_url(url):
        _, host, path, query, _ = urlsplit(url)
        filtered_query = "&".join(
            param
            for param in query.split("&")
            if not param.startswith(("utm_", "ref="))
        )
        host_and_path = (
            re.sub(r"^(www|m)\.", "", host) + path[:1] + path[1:].removesuffix("/")
        )
        return f"https://{host_and_path}?{filtered_query}".removesuffix("?")

    defragged_urls = [urldefrag(url).url for url in urls]
    links = [*links, *[(url, normalize_url(url)) for url in defragged_urls]]
    component_by_url = reference_connected_components(
        {url for link in links for url in link}, links
    )
    blocked_components = {
        component_by_url[url]
        for url in component_by_url
        if match_longest_rule(url)[1] == "block"
    }
    inherited_verdicts = [
        "block" if component_by_url[url] in blocked_components else "allow"
        for url in defragged_urls
    ]
    return [
        (rule, action or inherited)
        for (rule, action), inherited in zip(
            map(match_longest_rule, defragged_urls), inherited_verdicts
        )
    ]


@pytest.mark.parametrize("seed", [0, 1])
def test_query_matches_reference_on_random_link_graph(spark, tmp_path, seed):
    rng, links, pages = random.Random(seed), [], []
    hosts = ["a.net", "b.org", "www.b.org", "c.org", "example.com"]
    directories = ["de", "it", "nl", "en", "es"]

    def random_path():
        return f"/{rng.choice(directories)}/{rng.randrange(12)}"

    for page_id in range(300):
        url = f"http://{rng.choice(hosts)}{random_path()}"
        target = (
            rng.choice(["", "..", "./x/../..", "../../..", f"//{rng.choice(hosts)}"])
            + random_path()
        )
        tag = rng.choice(
            [
                '<link rel=canonical href="{}">',
                '<meta http-equiv=refresh content="0;url={}">',
            ]
        )
        wrapper = rng.choice(["{}", "{}", "<!-- {} -->", "<script>{}</script>"])
        pages.append((page_id, url, wrapper.format(tag.format(target))))
        links += [(url, urljoin(url, target))] if wrapper == "{}" else []
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = reference_url_verdicts([url for _, url, _ in pages], links)
    assert min(expected.count((None, "block")), expected.count((None, "allow"))) > 20
    assert [
        (row.rule, row.verdict)
        for row in sorted(queries.url_verdicts(spark, str(tmp_path)).collect())
    ] == expected


def test_query_applies_rules_without_python_udfs(spark, data_root):
    result_df = queries.url_verdicts(spark, str(data_root / "sf0.01"))
    rows = result_df.collect()
    urls = {page["page_id"]: page["url"] for page in table(data_root, "pages")}
    assert (
        len(rows) == len(urls)
        and "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert all(f"://{row.host}{row.path}" in urls[row.page_id] for row in rows)
    assert [(row.rule, row.verdict) for row in rows] == reference_url_verdicts(
        [urls[row.page_id] for row in rows], []
    )
