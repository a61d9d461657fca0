"""URL filtering by curated rules and, where no rule speaks, by the reputation of the host.

Every page is an outcome for its host: blocked by a rule or not. A host with few pages leans on its registered
domain, that on its suffix, and that on all pages, each through a beta-binomial prior made of the others' pages. A page
without a rule is blocked only if its host's rate of blocked pages is high even at the lower end of its posterior.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.beta_prior import discounted, inherited, sibling_weight, surely
from civicflow.sources.staging import staged
from civicflow.llm.text import bind

# Under a country's two letters, names are mostly registered below a label for their kind, as in ``co.uk``.
COUNTRY_SUFFIX = r"^(ac|co|com|edu|go|gob|gouv|gov|mil|ne|net|or|org)\.[a-z]{2}$"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule (``host/path``) fitting a page, else NULL.

    A rule fits its host and all subdomains when the page's path starts with the rule's. The rules are looked up
    by each ending of the host, so their number does not slow the match.
    """
    by_host: dict[str, list[str]] = {}
    for rule in rules:
        by_host.setdefault(rule.partition("/")[0], []).append(rule)
    if not by_host:
        return F.lit(None).cast("string")
    table = F.create_map(*[x for k, v in by_host.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])

    def longest(labels: Column) -> Column:
        endings = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
        found = F.flatten(F.transform(endings, lambda e: F.coalesce(F.try_element_at(table, e), F.array().cast("array<string>"))))
        fits = F.filter(found, lambda r: F.startswith(path, F.substr(r, F.instr(r, F.lit("/")))))
        return F.array_max(F.transform(fits, lambda r: F.struct(F.length(r).alias("n"), r.alias("rule"))))["rule"]

    return bind(F.split(host, r"\."), longest)


def _is_address(host: Column) -> Column:
    return host.rlike(r"^[0-9.]+(:[0-9]*)?$|^\[")


def _suffix(host: Column) -> Column:
    """What names are registered under; empty for addresses, which have no names."""
    name = F.regexp_replace(host, ":[0-9]*$", "")
    last_two = F.substring_index(name, ".", -2)
    return F.when(_is_address(host), "").when(last_two.rlike(COUNTRY_SUFFIX), last_two).otherwise(F.substring_index(name, ".", -1))


def _domain(host: Column) -> Column:
    """The registered name that a host belongs to; an address stands for itself."""
    name = F.regexp_replace(host, ":[0-9]*$", "")
    labels = F.when(F.substring_index(name, ".", -2).rlike(COUNTRY_SUFFIX), F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2))
    return F.when(_is_address(host), host).otherwise(labels)


def _summed(groups: DataFrame, weight: float, *parents: str) -> DataFrame:
    """Per parent its groups' observations and hits, each group discounted as one example of many."""
    worth = discounted(F.col("n"), weight)
    return groups.groupBy(*parents).agg(F.sum(worth).alias("n"), F.sum(worth * F.col("hits") / F.col("n")).alias("hits"))


def host_rates(pages: DataFrame) -> DataFrame:
    """Per host: pages ``n``, blocked pages ``hits``, posterior ``rate`` and its lower bound ``at_least``.

    ``pages`` has host and blocked (boolean). What is known of all pages passes down to suffixes, registered domains and
    hosts. At each level only the siblings' pages add to it, and it loses weight as siblings differ.
    """
    hosts = staged(
        pages.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("blocked").cast("int")).alias("hits"))
        .withColumns({"domain": _domain(F.col("host")), "suffix": _suffix(F.col("host"))})
    )
    of_hosts = sibling_weight(hosts, ["suffix", "domain"])
    domains = staged(_summed(hosts, of_hosts, "suffix", "domain"))
    of_domains = sibling_weight(hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")), ["suffix"])
    suffixes = staged(_summed(domains, of_domains, "suffix"))
    of_suffixes = sibling_weight(hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")))
    total = _summed(suffixes, of_suffixes).first()
    # Before any page is seen, every rate is as likely as its opposite; that counts for one page.
    known = {"n": F.lit((total["n"] or 0.0) + 1), "hits": F.lit((total["hits"] or 0.0) + 0.5)}

    def passed_down(known: dict[str, Column], weight: float) -> dict[str, Column]:
        """Weight and mean of the prior of each group, from what is known without the group itself."""
        worth = discounted(F.col("n"), weight)
        others = F.greatest(known["n"] - worth, F.lit(1e-9))
        mean = F.greatest(known["hits"] - worth * F.col("hits") / F.col("n"), F.lit(0.0)) / others
        return {"weight": inherited(others, weight), "mean": F.least(mean, F.lit(1.0))}

    def within(groups: DataFrame, parents: DataFrame, on: list[str], weight: float) -> DataFrame:
        """``groups`` with their priors, from the parents' own priors and the other groups in each."""
        above = parents.select(*on, (F.col("n") + F.col("weight")).alias("known_n"), (F.col("hits") + F.col("weight") * F.col("mean")).alias("known_hits"))
        return groups.join(above, on).withColumns(passed_down({"n": F.col("known_n"), "hits": F.col("known_hits")}, weight)).drop("known_n", "known_hits")

    suffixes = suffixes.withColumns(passed_down(known, of_suffixes))
    domains = within(domains, suffixes, ["suffix"], of_domains)
    hosts = within(hosts, domains, ["suffix", "domain"], of_hosts)
    n = F.col("n") + F.col("weight")
    rate = (F.col("hits") + F.col("weight") * F.col("mean")) / n
    return hosts.select("host", "n", "hits", rate.alias("rate"), surely(rate, n).alias("at_least"))


def judge_urls(pages: DataFrame, rules: dict[str, str], max_rate: float = 0.5) -> DataFrame:
    """Per page: page_id, host, path, rule, verdict (``allow`` or ``block``) and the host's blocked rate.

    ``rules`` maps a rule such as ``example.com/de/`` to its verdict. Pages without a rule are blocked when their
    host's rate surely exceeds ``max_rate``. A NULL url, or one without ``://``, has an empty host and path; those
    pages form one host. Repeated pages each count and each get a row; only page_id and url are read.
    """
    blocking = [rule for rule, verdict in rules.items() if verdict == "block"]
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = staged(parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(rules))))
    blocked = F.coalesce(F.col("rule").isin(blocking), F.lit(False))
    rates = host_rates(ruled.select("host", blocked.alias("blocked"))).select("host", "rate", "at_least")
    by_host = F.when(F.col("at_least") > max_rate, "block").otherwise("allow")
    return ruled.join(rates, "host").select(
        "page_id", "host", "path", "rule",
        F.when(blocked, "block").when(F.col("rule").isNotNull(), "allow").otherwise(by_host).alias("verdict"),
        F.col("rate").alias("host_rate"),
    )
