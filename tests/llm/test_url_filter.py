"""Check URL parsing and curated rules on handwritten cases, and mined rules against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from shoptrail.llm import queries, url_filter
from tests.llm.support import read_rows, table, with_conflicting_columns, write_corpus
from tests.support import get_executed_plan, collect_sorted_rows

# All URLs are synthetic test data.
URL_CASES = [
    (
        "https://WWW.Example.ORG/es/1?x=/en/",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/12#top",
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ("http://example.org?a=/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x://com/de/y://a.org/", "com", "/de/y://a.org/", "com/de/", "block"),
    ("http://É.com/fr/\nb", "É.com", "/fr/\nb", "com/fr/", "allow"),
    (
        "://" + "a." * 50_000 + "com/de/",
        "a." * 50_000 + "com",
        "/de/",
        "com/de/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def create_labelled_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "url string, judged string", rows)
    ).withColumnsRenamed({"verdict": "other", "judged": "verdict"})


def pages(spark, rows):
    return with_conflicting_columns(table(spark, "page_id bigint, url string", rows))


def tokens(url: str) -> list[str]:
    host, path = url.removeprefix("http://").split("/", 1)
    parts = {"host": host, "path": path}
    return sorted(
        {
            f"{tag}:{w}"
            for tag, part in parts.items()
            for w in re.findall("[a-z]+", part)
        }
    )


def brute_force_rules(examples: list[tuple[str, str]], needed: int) -> list[tuple]:
    """Mine ``(confidence, support, verdict, antecedent)`` rules by enumerating token subsets."""
    counts = Counter(
        (itemset, verdict)
        for url, verdict in examples
        for size in range(1, len(tokens(url)) + 1)
        for itemset in combinations(tokens(url), size)
    )
    strong_rules = {
        (itemset, verdict): confidence
        for (itemset, verdict), n in counts.items()
        if (confidence := n / (counts[itemset, "allow"] + counts[itemset, "block"]))
        >= 0.9
        and n >= needed
    }
    return sorted(
        (confidence, counts[itemset, verdict] / len(examples), verdict, list(itemset))
        for (itemset, verdict), confidence in strong_rules.items()
        if not any(
            strong_rules.get((subset, verdict), 0) >= confidence
            for size in range(1, len(itemset))
            for subset in combinations(itemset, size)
        )
    )


def test_longest_curated_rule_takes_precedence(spark, as_if_large):
    rows = [
        (None, URL_CASES[0][0]),
        *enumerate(case[0] for case in URL_CASES),
        (len(URL_CASES) - 1, None),
    ]
    curated_rules = url_filter.create_curated_rules(spark, queries.CURATED_URL_RULES)
    empty_rules = url_filter.mine_rules(create_labelled_df(spark, []))
    classified_df = url_filter.classify_urls(
        pages(spark, rows), curated_rules, empty_rules
    )
    expected = [case[1:] for case in [URL_CASES[0], *URL_CASES, URL_CASES[-1]]]
    assert [row[1:5] for row in collect_sorted_rows(classified_df)] == expected
    assert "Python" not in get_executed_plan(classified_df)
    assert (
        collect_sorted_rows(
            url_filter.classify_urls(pages(spark, []), curated_rules, empty_rules)
        )
        == []
    )


def test_rule_mining_and_matching_agree_with_brute_force(spark, as_if_large):
    rng, examples = random.Random(1), []
    for n in range(400):
        site = rng.choice(["free", "news", "shop"])
        topic = rng.choice(["pills", "tea", "maps"])
        is_blocked = ((site, topic) == ("free", "pills")) != (rng.random() < 0.04)
        url = f"http://{site}.{rng.choice(['test', 'invalid'])}/{topic}/{n}"
        examples.append((url, "block" if is_blocked else "allow"))
    expected_rules = brute_force_rules(examples, needed=20)
    noise = [
        (None, "block"),
        (examples[0][0], None),
        ("http://a/", "maybe"),
        *examples[:50],
    ]
    mined_rules = url_filter.mine_rules(
        create_labelled_df(spark, examples + noise), min_support=0.05
    )
    assert (
        collect_sorted_rows(
            mined_rules, "confidence", "support", "verdict", "antecedent"
        )
        == expected_rules
    )

    urls = [
        "http://free.example/pills",
        "http://pills.example/free",
        "http://free.listed/pills",
    ]
    urls += [url for url, _ in examples]
    curated_rules = url_filter.create_curated_rules(spark, [("allow", "listed/")])
    actual = collect_sorted_rows(
        url_filter.classify_urls(
            pages(spark, enumerate(urls)), curated_rules, mined_rules
        )
    )
    assert [row[4] for row in actual[:3]] == ["block", "allow", "allow"]
    for url, row in zip(urls, actual):
        best_rule = max(
            (rule for rule in expected_rules if set(rule[3]) <= set(tokens(url))),
            default=None,
        )
        assert row[5:] == (
            (" ".join(best_rule[3]), pytest.approx(best_rule[0]))
            if best_rule
            else (None, None)
        )


def test_mines_rules_from_least_informative_tokens_in_long_urls(spark):
    # On its own, a site or topic does not predict the verdict; each directory is weakly predictive.
    directories = "a b c d e f g h".split()
    examples = []
    for n in range(160):
        site = ["free", "news"][n % 2]
        topic = ["pills", "maps"][n // 2 % 2]
        is_blocked = (site == "free") == (topic == "pills")
        path = directories[: n // 4] if is_blocked and n < 16 else directories
        examples.append(
            (
                f"http://{site}/{'/'.join(path)}/{topic}/{n}",
                ["allow", "block"][is_blocked],
            )
        )
    mined_rules = url_filter.mine_rules(
        create_labelled_df(spark, examples), min_examples=20
    )
    actual = collect_sorted_rows(
        mined_rules, "confidence", "support", "verdict", "antecedent"
    )
    assert actual == brute_force_rules(examples, needed=20)
    assert (1.0, 0.25, "block", ["host:free", "path:pills"]) in actual


def test_cooccurring_tokens_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    examples = [(f"http://spam.test/{path}/{n}", "block") for n in range(30)]
    examples += [(f"http://news.test/{n}", "allow") for n in range(30)]
    mined_rules = url_filter.mine_rules(create_labelled_df(spark, examples))
    classified_df = url_filter.classify_urls(
        pages(spark, enumerate(url for url, _ in examples)),
        url_filter.create_curated_rules(spark, []),
        mined_rules,
    )
    assert [row[4] for row in collect_sorted_rows(classified_df)] == [
        verdict for _, verdict in examples
    ]


def test_report_classifies_every_page(spark, sample_dir):
    rows = collect_sorted_rows(queries.url_verdicts(spark, sample_dir))
    assert [row[:1] for row in rows] == sorted(
        read_rows(sample_dir, "pages", "page_id")
    )
    assert {(row[4], row[3]) for row in rows if row[3]} == set(
        queries.CURATED_URL_RULES
    )
    # Labels in the sample data are independent of the URLs.
    assert {row[4] for row in rows if not row[3]} == {"allow"}


def test_report_learns_spam_without_fitting_noise_or_relearning_curated_rules(
    spark, tmp_path
):
    rng, rows, labels = random.Random(0), [], []
    for n in range(3000):
        site = rng.choice(["blog", "free", "shop"])
        tld = rng.choice(["com"] * 9 + ["net"])
        directory = rng.choice(["de", "en", "pills"])
        rare_token = "".join(rng.choices("abcdefgh", k=3))
        rows.append(
            (n, f"http://{site}.example.{tld}/{directory}/{rare_token}/{n}.html", None)
        )
        labels.append(
            (n, int((site, directory) != ("free", "pills") and rng.random() < 0.7), 0)
        )
    classified_df = queries.url_verdicts(
        spark, write_corpus(spark, tmp_path, pages=rows, labels=labels)
    )
    for (_, url, _), row in zip(rows, collect_sorted_rows(classified_df), strict=True):
        is_spam = url.startswith("http://free.") and "/pills/" in url
        assert row[4] == ("block" if is_spam or ".com/de/" in url else "allow")
        assert is_spam == (row[5] == "host:free path:pills")
