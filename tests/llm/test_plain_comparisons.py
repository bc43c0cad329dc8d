"""Page verdicts and toxic matches against plain Python over made-up random tables."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rivulet.llm import toxicity, urls

RULES = (urls.Rule("allow", "org.test", "/"), urls.Rule("block", "net.test", "/"),
         urls.Rule("block", "org.test", "/ads/"), urls.Rule("allow", "b.net.test", "/ads/"))
HOSTS = [f"{name}.{end}" for end in ("org.test", "net.test", "com.test") for name in "abcdefg"]


def _ruling(host, path):
    fitting = [r for r in RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    return max(fitting, key=lambda r: len(r.host + r.path), default=None)


def _spread(flow, own):
    """The scores at which propagation comes to rest, by solving for them."""
    sent = flow.sum(axis=0)
    flow = np.where(sent > 0, flow / np.maximum(sent, 1), np.eye(len(own)))
    return np.linalg.solve(np.eye(len(own)) - 0.85 * flow, 0.15 * own)


def test_verdicts_match_plain_python(spark):
    rng = random.Random(5)
    pages, links = [], np.zeros((len(HOSTS), len(HOSTS)))
    for number in range(400):
        host, path = rng.randrange(len(HOSTS)), rng.choice(["", "/", "/ads/x", "/news/1"])
        # Mostly to hosts of the same kind, so that distrust gathers somewhere.
        to = [rng.choice([host // 7 * 7 + rng.randrange(7), 7 + rng.randrange(7)]) for _ in range(rng.randrange(4))]
        for target in to:
            links[target, host] += 1
        html = " ".join(f"<a href='https://{HOSTS[t]}/p'>x</a>" for t in to)
        pages.append((number, f"https://{HOSTS[host].upper()}{path}?q=/ads/", html, host, path))
    ruled = [_ruling(HOSTS[host], path) for _, _, _, host, path in pages]

    def share(verdict):
        hits = [[r is not None and r.verdict == verdict for r, p in zip(ruled, pages) if p[3] == h] for h in range(len(HOSTS))]
        return np.array([np.mean(h) if h else 0.0 for h in hits])

    trust, distrust = _spread(links, share("allow")), _spread(links.T, share("block"))
    # How far a host is from being judged the other way.
    margin = np.minimum(distrust - 0.5, distrust - trust)
    table = spark.createDataFrame([p[:3] for p in pages], "page_id int, url string, html string")
    found = {r["page_id"]: r for r in urls.judge(table, RULES).collect()}
    assert len(found) == len(pages)
    by_host = set()
    for (number, _, _, host, path), rule in zip(pages, ruled):
        row = found[number]
        assert (row["host"], row["path"], row["rule"]) == (HOSTS[host], path, rule and rule.host + rule.path)
        if rule:
            assert row["verdict"] == rule.verdict
        elif abs(margin[host]) > 0.01:  # propagation ends a little before it comes to rest
            by_host.add(row["verdict"])
            assert row["verdict"] == ("block" if margin[host] > 0 else "allow")
    assert by_host == {"allow", "block"}


def _occurrences(text, part):
    return sum(text.startswith(part, i) for i in range(len(text)))


def test_matches_are_those_of_a_plain_search():
    rng = random.Random(3)
    weights = {"trash": 2.0, "clow": 1.5, "ugh ": 1.0, "scumb": 3.0}
    exceptions = ("trash can", "circus clown", "tea cup")
    density = toxicity._matcher(toxicity.Lexicon(weights, exceptions))
    words = ["trash", "Tr4sh", "trashy", "can", "cans", "clown", "сlоwn", "circus", "ugh", "ughs", "scumbag", "tea", "cup", "a"]
    for _ in range(500):
        text = rng.choice([" ", "  ", ", "]).join(rng.choices(words, k=rng.randrange(40)))
        folded = toxicity.fold(text)
        total = sum(weight * _occurrences(folded, f" {term}") for term, weight in weights.items())
        total -= 2.0 * _occurrences(folded, " trash can") + 1.5 * _occurrences(folded, " circus clown")
        assert density(text) == pytest.approx(1000 * max(0.0, total) / max(20, len(folded.split())))
