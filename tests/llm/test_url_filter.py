"""Tests for URL rules and block propagation through aliases. All sites are fictional."""

import random
import re
from urllib.parse import urljoin

from pyspark.sql.functions import lit

from caremarts.llm import jobs
from caremarts.llm.url_filter import (
    extract_alias_urls,
    apply_url_rules,
    resolve_url,
    build_rule_table,
)
from tests.comparison import assert_rows
from tests.llm.corpora import (
    PAGES_SCHEMA,
    collect_column,
    with_conflicting_columns,
    write_corpus,
)
from tests.tables import create_df


def _canonical_link_tag(url):
    return f'<link rel="canonical" href="{url}">'


def _reference_url_verdict(url):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = []
    for action, rule in jobs.URL_RULES:
        domain, _, prefix = rule.partition("/")
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{prefix}"):
            matching_rules.append((len(rule), rule, action))
    return host, path, *max(matching_rules, default=(0, None, None))[1:]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, tmp_path):
    rng = random.Random(13)
    parts = [
        ["http://", "HTTPS://", "://", "", "a?b://", "//"],
        ["", "", "www.", "A.B.", "x", "É.", "user@"],
        [
            "example.org",
            "EXAMPLE.ORG",
            "org",
            "example.com",
            "com",
            "example.net",
            "org:8080",
        ],
        ["", "/", "/es/", "/es", "/ES/", "/en/1", "/en/21", "/fr/", "/de/", "/x/de/"],
        ["", "7", "?q=/es/", "#/de/", "\n", "?u=http://org/"],
    ]
    urls = ["".join(map(rng.choice, parts)) for _ in range(1500)]
    pages_df = create_df(spark, [(*row, "") for row in enumerate(urls)], PAGES_SCHEMA)
    corpus_dir = write_corpus(tmp_path, pages=pages_df)
    verdicts_df = jobs.url_verdicts(spark, corpus_dir).selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"
    )
    assert_rows(
        verdicts_df,
        [(page_id, *_reference_url_verdict(url)) for page_id, url in enumerate(urls)],
    )


def test_resolves_canonical_and_meta_refresh_aliases(spark):
    cases = {
        _canonical_link_tag("//b.net/x?a=1&amp;b=2"): ["https://b.net/x?a=1&b=2"],
        "<LINK HREF=/top REL=Canonical>": ["http://a.net/top"],
        _canonical_link_tag("../up/./page")
        + _canonical_link_tag("?p=2"): [
            "http://a.net/one/up/page",
            "http://a.net/one/two/three?p=2",
        ],
        "<meta content='0; URL=next' http-equiv='Refresh'>": [
            "http://a.net/one/two/next"
        ],
        f"<!-- {_canonical_link_tag('/x')} --><script>'{_canonical_link_tag('/y')}'</script>": [],
        '<link rel="stylesheet" href="/s.css"><meta name="url" content="url=/z">': [],
    }
    pages_df = create_df(spark, enumerate(cases), "page_id long, html string")
    aliases = extract_alias_urls(lit("http://a.net/one/two/three?q"), pages_df.html)
    assert collect_column(pages_df.withColumn("aliases", aliases), "aliases") == list(
        cases.values()
    )


def test_url_resolution_matches_urljoin(spark):
    rng = random.Random(14)

    def make_relative_url():
        segments = rng.choices(
            ["x", "y.html", ".", "..", "..", "...", ".x"], k=rng.randint(1, 6)
        )
        prefix, suffix = rng.choice(["", "/"]), rng.choice(
            ["", "", "/", "?to=a/../b", "#a/./b"]
        )
        return prefix + "/".join(segments) + suffix

    base_urls = [
        "https://a.net",
        "https://a.net/one/",
        "https://a.net/one/two/three?q=/",
    ]
    links = [(rng.choice(base_urls), make_relative_url()) for _ in range(1000)]
    links.append((base_urls[1], "down/" * 50_000 + "../" * 49_999))
    links_df = create_df(spark, links, "base string, reference string")
    resolved_df = links_df.withColumn(
        "url", resolve_url(links_df.base, links_df.reference)
    )
    assert_rows(resolved_df, [(*link, urljoin(*link)) for link in links])


def test_dot_segments_in_aliases_do_not_bypass_block_rules(spark):
    targets = ["/open/../shut/1", "http://a.net/./shut/2", "/shut/../open/3"]
    pages = [
        (n, f"http://a.net/{n}", _canonical_link_tag(target))
        for n, target in enumerate(targets)
    ]
    verdicts_df = apply_url_rules(
        create_df(spark, pages, PAGES_SCHEMA),
        build_rule_table(spark, [("block", "a.net/shut/")]),
    )
    assert collect_column(verdicts_df, "verdict") == ["block", "block", "allow"]


def test_blocks_propagate_through_aliases_and_stop_at_explicit_allow(spark):
    rules = [("block", "bad.net"), ("allow", "good.net/")]
    rules += [("block", "tie.net/"), ("allow", "tie.net/")]
    pages = [
        (1, "http://mirror.net/a", _canonical_link_tag("https://www.bad.net/a")),
        (2, "https://MIRROR.net:443/a?utm_source=feed#top", ""),
        (3, "http://good.net/a", _canonical_link_tag("http://mirror.net/a")),
        (4, "http://hop.net/40", ""),
        (5, "http://mirror.net/a?page=2", _canonical_link_tag("http://good.net/b")),
        (
            6,
            "http://bad.net/b",
            "<meta http-equiv=refresh content=0;url=http://landing.net>",
        ),
        (7, "http://landing.net/", ""),
        (8, "http://tie.net/", ""),
    ]
    redirects = [(f"http://hop.net/{n + 1}", f"http://hop.net/{n}") for n in range(40)]
    redirects += [
        ("http://hop.net/0", "http://mirror.net/a"),
        (None, "http://bad.net/"),
    ]
    redirects_df = create_df(spark, redirects, "source string, target string")
    verdicts_df = apply_url_rules(
        create_df(spark, pages, PAGES_SCHEMA),
        build_rule_table(spark, rules),
        redirects_df,
    )
    expected = [(page_id, "block", "bad.net") for page_id in (1, 2, 4, 6, 7)]
    expected += [(page_id, "allow", None) for page_id in (3, 5, 8)]
    assert_rows(verdicts_df["page_id", "verdict", "blocked_by"], expected)


def test_handles_edge_case_rows(spark):
    long_page = "<link <!-- --> <p>" * 100_000 + _canonical_link_tag("http://bad.net/")
    pages = [
        (None, None, None),
        (1, "", ""),
        (2, "no url", _canonical_link_tag("http://bad.net/")),
    ]
    pages += [(3, "http://a.net/", long_page), *[(4, "http://bad.net/", None)] * 2]
    pages_df = with_conflicting_columns(create_df(spark, pages, PAGES_SCHEMA))
    verdicts_df = apply_url_rules(
        pages_df, build_rule_table(spark, [("block", "bad.net/")])
    )
    expected = [(page_id, "", "", None, "allow") for page_id in (None, 1, 2)]
    expected += [
        (3, "a.net", "/", None, "block"),
        *[(4, "bad.net", "/", "bad.net/", "block")] * 2,
    ]
    assert_rows(verdicts_df["page_id", "host", "path", "rule", "verdict"], expected)
    assert_rows(
        apply_url_rules(pages_df, build_rule_table(spark, [])).select("verdict"),
        [("allow",)] * 6,
    )
