"""Host reputation and host rules: verdicts on made-up hosts, and rates against a plain computation."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from civicflow.llm.beta_prior import sibling_weight
from civicflow.llm.host_reputation import host_rates, judge_urls
from civicflow.llm.host_rules import judge_by_host

RULES = {"com/bad/": "block", "org/bad/": "block", "uk/bad/": "block"}


def verdicts(spark, hosts: dict[str, tuple[int, int]]) -> dict[str, str]:
    """The verdict on one page without a rule per host, whose other pages are ``(good, bad)``."""
    urls = [f"http://{h}/{kind}/{i}" for h, counts in hosts.items() for kind, n in zip(("good", "bad"), counts) for i in range(n)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r.host: r.verdict for r in judge_urls(pages, RULES).filter("rule is null").collect()}


def test_a_large_bad_host_does_not_condemn_new_ones(spark):
    got = verdicts(spark, {"x.com": (10, 90), "new.com": (1, 0), "other.org": (3, 0), "a.co.uk": (2, 30), "b.co.uk": (1, 0)})
    assert got == {"x.com": "block", "new.com": "allow", "other.org": "allow", "a.co.uk": "block", "b.co.uk": "allow"}


def test_a_new_host_leans_on_its_domain_when_all_hosts_there_are_alike(spark):
    farm = {f"h{i}.farm.com": (2, 18) for i in range(40)}
    fine = {f"h{i}.fine{i % 9}.com": (19, 1) for i in range(40)}
    got = verdicts(spark, {**farm, **fine, "new.farm.com": (1, 0), "new.fine1.com": (1, 0)})
    assert got["new.farm.com"] == "block" and got["new.fine1.com"] == "allow"
    assert all(got[h] == "block" for h in farm) and all(got[h] == "allow" for h in fine)


def plain_rates(hosts: dict[str, tuple[int, int]], weights: tuple[float, float, float]) -> dict[str, float]:
    """Posterior means, each computed anew from the pages of all other hosts. Hosts are ``name.domain.suffix``."""
    def share(groups, weight):
        worth = [n * (weight + 1) / (n + weight) for n, _ in groups]
        return sum(worth), sum(w * hits / n for w, (n, hits) in zip(worth, groups))

    rates = {}
    for host, (n, hits) in hosts.items():
        tree = defaultdict(lambda: defaultdict(list))
        for other, counts in hosts.items():
            tree[other.split(".")[2]][other.split(".")[1]].append((other, counts))
        _, domain, suffix = host.split(".")
        domains = {(s, d): share([c for _, c in group], weights[0]) for s in tree for d, group in tree[s].items()}
        suffixes = {s: share([domains[s, d] for d in tree[s]], weights[1]) for s in tree}
        siblings = [
            ([v for s, v in suffixes.items() if s != suffix], weights[2]),
            ([v for (s, d), v in domains.items() if s == suffix and d != domain], weights[1]),
            ([c for h, c in tree[suffix][domain] if h != host], weights[0]),
        ]
        weight, mean = 1.0, 0.5
        for groups, of_level in siblings:
            more, more_hits = share(groups, of_level)
            known = weight + more
            mean = (weight * mean + more_hits) / known
            weight = known * of_level / (known + of_level + 1)
        rates[host] = (hits + weight * mean) / (n + weight)
    return rates


def test_rates_equal_a_plain_computation(spark):
    pick = random.Random(3)
    hosts = {}
    for i in range(60):
        n = pick.choice([1, 2, 5, 40])
        hosts[f"h{i}.d{pick.randrange(12)}{'abc'[i % 3]}.{'abc'[i % 3]}"] = (n, sum(pick.random() < (i % 12) / 12 for _ in range(n)))
    rows = [(h, i < hits) for h, (n, hits) in hosts.items() for i in range(n)]
    got = {r.host: r.rate for r in host_rates(spark.createDataFrame(rows, "host string, blocked boolean")).collect()}

    def weight(level: int) -> float:
        """The weight of siblings that share their last ``level`` labels."""
        sums = defaultdict(lambda: [0, 0])
        for h, (n, hits) in hosts.items():
            key = tuple(h.split(".")[2 - level:])
            sums[key] = [sums[key][0] + n, sums[key][1] + hits]
        groups = spark.createDataFrame([(".".join(k[1:]), n, hits) for k, (n, hits) in sums.items()], "parent string, n long, hits long")
        return sibling_weight(groups, ["parent"])

    assert got == pytest.approx(plain_rates(hosts, (weight(2), weight(1), weight(0))))


def test_siblings_weigh_more_the_more_alike_they_are(spark):
    make = lambda shares: sibling_weight(spark.createDataFrame([(100, round(100 * s)) for s in shares], "n long, hits long"))
    assert make([0.0, 1.0] * 20) < 0.01 < make([0.3, 0.7] * 20) < make([0.45, 0.55] * 20) <= 41
    assert make([0.4]) == make([0.0, 0.0]) == 2.0


def test_documents_of_untidy_hosts_go(spark):
    good = " ".join(f"word{i}" for i in range(60))
    symbols, lines = good + " #" * 12, "\n".join([good, "again", "again", "again"])
    rows = [(i, symbols if i % 10 else good, "symbols") for i in range(50)] + [(100 + i, lines if i % 10 else good, "lines") for i in range(50)]
    rows += [(200 + i, good if i % 10 else "short", "fine") for i in range(300)] + [(900, good, "new"), (901, good, None), (902, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in judge_by_host(docs).collect()}
    assert not got[1].base_failed and not got[101].base_failed
    assert {i for i, r in got.items() if r.kept} == {200 + i for i in range(300) if i % 10} | {900, 901}
