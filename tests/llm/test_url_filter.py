"""Test the glob automaton against regular expressions and URL verdicts against SQL."""

import random
import re

import pytest

from chartveil.errors import ConfigurationError
from chartveil.llm.queries import URL_RULES, url_verdicts
from chartveil.llm.url_filter import GlobAutomaton, UrlRule, apply_url_rules
from chartveil.statements import load_statement
from tests.llm.support import query_corpus, table, write_corpus
from tests.support.results import assert_same_rows

# Synthetic URLs, each mapped to the rule expected to determine its verdict.
EXPECTED_RULE_BY_URL = {
    "https://WWW.Example.COM/en/a?x=/fr/": "www.example.com/en/",
    "http://awww.example.com/en/": "example.com/en/",
    "http://example.com/EN/": "com/",
    "http://notexample.com/en/1": "com/",
    "ftp://net/es/#top": "net/es/",
    "http://a.net/fr/" + "x" * 30_000: "net/fr/",
    "http://a.org/b.com/": None,
    "http://a.org?next=http://b.com/": None,
    "http://example.com": None,
    "http://example.com:80/en/": None,
    "http://İKK.net/\n/fr/": None,
    "example.com/en/": None,
    "": None,
    None: None,
}


def as_regex(glob):
    wildcards = {"*": "[^/]*", "?": "[^/]"}
    tokens = re.findall(r"\*+|.", glob)
    parts = (
        wildcards.get(token, ".*" if "**" in token else re.escape(token))
        for token in tokens
    )
    return re.compile("".join(parts))


@pytest.mark.parametrize("seed", range(5))
def test_multiword_glob_automaton_matches_regex(seed):
    rng = random.Random(seed)
    tokens = [*"ab./é" * 2, "*", "**", "?"]
    globs = [
        "a" * 70 + "*b",
        *("".join(rng.choices(tokens, k=7)) for _ in range(60)),
        "",
    ]
    texts = ["".join(rng.choices("ab./é😀", k=rng.randrange(12))) for _ in range(2000)]
    texts += ["a" * 69 + "b", "a" * 90 + "b"]
    patterns = [*map(as_regex, globs), re.compile(".*")]
    expected = [
        next(i for i, regex in enumerate(patterns) if regex.fullmatch(t)) for t in texts
    ]
    assert GlobAutomaton(globs).first_match(texts).tolist() == expected
    assert len(set(expected)) > 10


def test_longest_matching_rule_takes_precedence(spark):
    rows = apply_url_rules(
        table(spark, "pages", enumerate(EXPECTED_RULE_BY_URL)), URL_RULES
    ).collect()
    assert {row.url: row.rule for row in rows} == EXPECTED_RULE_BY_URL
    verdicts = {rule.name: rule.verdict for rule in URL_RULES}
    assert all(row.verdict == verdicts.get(row.rule, "allow") for row in rows)


def test_blocks_on_tie_and_overwrites_conflicting_columns(spark):
    pages = table(spark, "pages", [(1, "http://ads7.shop.test/x/y/z.js")] * 2)
    rules = [
        UrlRule("allow", "ads?.*.test", "/**.js"),
        UrlRule("block", "ADS*.*.test", "/x/*/z"),
    ]
    result_df = apply_url_rules(pages.selectExpr("*", "0 AS rule", "0 AS host"), rules)
    assert (
        result_df.select("host", "verdict").collect()
        == [("ads7.shop.test", "block")] * 2
    )


def test_uses_default_without_rules_and_rejects_unknown_verdicts(spark):
    pages = table(spark, "pages", [(1, "http://a.test/")])
    result_df = apply_url_rules(pages, [], default="block")
    assert result_df.select("rule", "verdict").first() == (None, "block")
    with pytest.raises(ConfigurationError, match="verdict"):
        apply_url_rules(pages, [UrlRule("maybe", "test")])


def test_verdicts_match_sql(spark, sample, tmp_path):
    for corpus in (
        sample,
        write_corpus(
            tmp_path, pages=[*enumerate(EXPECTED_RULE_BY_URL), (None, "")] * 2
        ),
    ):
        expected = query_corpus(corpus, load_statement("url_verdicts"))
        assert_same_rows(url_verdicts(spark, corpus), expected)
