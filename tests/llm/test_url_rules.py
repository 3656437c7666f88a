"""Test URL rule matching against a brute-force reference. All hosts are synthetic."""

import random
import re
from fnmatch import fnmatchcase
from functools import partial

import pytest

from logpulse.llm import url_rules
from logpulse.llm.url_rules import index_rules, apply_url_rules
from logpulse.operators.joins import Lookup
from tests.comparison import assert_same_rows, sorted_rows
from tests.llm.corpora import (
    LOWER_ASCII,
    with_clashing_columns,
    without_clashing_columns,
)
from tests.samples import create_df

RULES = "host string, path string, verdict string"
PAGES = "page_id bigint, url string"
EDGE_CASE_URLS = [
    *[
        None,
        "",
        "a.org/x",
        "://",
        "http:///x",
        "http://a.org",
        "http://a.org?q=/x",
        "http://a.org#/x",
    ],
    *[
        "HTTP://É.A.ORG/X",
        "http://a.org:80/x",
        "http://u@a.org/x",
        "http://b.net/?to=http://a.org/x",
        "x://\n.org/\n",
    ],
    *["http://b.net/a.org/x", "http://aXorg/x", "http://a.org/(+)\\E/雨"],
    "http://" + "a." * 50_000 + "org/" + "x" * 100_000,
]


def brute_force(url: str | None, rules: list[tuple]) -> tuple:
    host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = host.translate(LOWER_ASCII), slash + rest
    matches = [
        (len(host_pattern + path_prefix), verdict, host_pattern + path_prefix)
        for host_pattern, path_prefix, verdict in rules
        if fnmatchcase(f".{host}", f"*.{host_pattern}")
        and fnmatchcase(path, f"{path_prefix}*")
    ]
    _, verdict, rule = max(matches, default=(0, "allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_indexed_lookup_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(
        url_rules, "Lookup", partial(Lookup, broadcast_bytes=broadcast_bytes)
    )
    rng = random.Random(14)

    def random_host(*extra: str) -> str:
        return ".".join(
            rng.choices(["a", "ab", "b-a", "org", "net", *extra], k=rng.randint(1, 3))
        )

    def random_path(*extra: str) -> str:
        return "".join(
            f"/{part}"
            for part in rng.choices(["x", "xy", "X", "", *extra], k=rng.randint(0, 3))
        )

    rules = [
        (random_host("a*"), random_path("*y"), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    rules += [
        ("a.org", "/(+)\\E/雨", "block"),
        ("*", "/X/X/X", "block"),
        ("org", "/x", "allow"),
        ("org", "/x", "block"),
    ]
    urls = [
        *EDGE_CASE_URLS,
        *[f"https://{random_host('AB')}{random_path()}" for _ in range(600)],
    ]
    rows = [*enumerate(urls), (None, urls[-1]), *[(0, urls[-2])] * 300]
    result = apply_url_rules(
        with_clashing_columns(create_df(spark, PAGES, rows)),
        create_df(spark, RULES, rules * 2),
    )
    assert_same_rows(
        without_clashing_columns(result),
        [(*row, *brute_force(row[1], rules)) for row in rows],
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    rules = [
        (*rule, "block")
        for rule in [
            ("Shop.com", "/en/rare"),
            ("com", "/en/"),
            ("*rare.com", None),
            ("*", "/x"),
        ]
    ]
    tokens = create_df(
        spark, "token string", [("com",)] * 9 + [("en",)] * 5 + [("shop",)] * 2
    )
    index = index_rules(create_df(spark, RULES, rules), tokens).select("rule", "token")
    assert dict(sorted_rows(index)) == {
        "shop.com/en/rare": "shop",
        "com/en/": "en",
        "*rare.com": "com",
        "*/x": "",
    }


def test_ignores_incomplete_rules_and_rejects_unknown_verdicts(spark):
    pages = create_df(spark, PAGES, [(1, "http://a.org/")])
    incomplete = create_df(
        spark, RULES, [(None, "/", "allow"), ("", "/", "allow"), ("org", "/", None)]
    )
    assert sorted_rows(
        apply_url_rules(pages, incomplete, default="block").select("rule", "verdict")
    ) == [(None, "block")]
    assert apply_url_rules(
        create_df(spark, PAGES, []), create_df(spark, RULES, [])
    ).isEmpty()
    with pytest.raises(Exception, match="unknown verdict: deny"):
        apply_url_rules(pages, create_df(spark, RULES, [("org", "/", "deny")]))
