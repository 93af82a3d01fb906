"""Allowing and blocking URLs by host and path rules held in a trie."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def rule_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """Rules ``host/path`` in a trie: reversed host labels first, then path segments.

    ``rules`` are pairs of verdict and rule, such as ``("block", "example.org/en/1")``.
    A rule fits its host and every subdomain, for paths that start with the
    rule's path (which may end inside a segment). The deepest fitting rule
    wins: more host labels first, then the longer path; of equal rules the one
    given last.
    """
    root: dict = {}
    for verdict, rule in rules:
        host, _, path = rule.partition("/")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.setdefault(label, {})
        *whole, last = path.split("/")
        # Path nodes hang below the key "/" of their host, away from its subdomains.
        node = node.setdefault("/", {})
        for segment in whole:
            node = node.setdefault(("/", segment), {})
        node.setdefault("rules", {})[last] = (verdict, rule)
    return root


def match(root: dict, host: str, path: str) -> tuple[str, str] | None:
    """``(verdict, rule)`` of the winning rule of a trie, or None when none fits."""
    found, node = None, root
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        found = _match_path(node.get("/"), path) or found
    return found


def _match_path(node: dict | None, path: str) -> tuple[str, str] | None:
    if node is None or not path.startswith("/"):
        return None
    found = None
    for segment in path[1:].split("/"):
        rules = node.get("rules", {})
        fitting = [start for start in rules if segment.startswith(start)]
        if fitting:
            found = rules[max(fitting, key=len)]
        node = node.get(("/", segment))
        if node is None:
            break
    return found


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages, rules: Iterable[tuple[str, str]], default: str = "allow", url: str = "url"):
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (these replace columns of the same names).

    ``rule`` is null where no rule fits; the verdict is then ``default``. A
    null URL, or one without ``://``, has an empty host and path and gets the
    default. The rules are a fixed list that the caller gives, sent to every
    task once.
    """
    trie = pages.sparkSession.sparkContext.broadcast(rule_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [match(trie.value, h, p) or (default, None) for h, p in zip(hosts, paths)]
            yield pd.DataFrame({"rule": [r for _, r in found], "verdict": [v for v, _ in found]}, dtype=object)

    parts = {"host": url_host(F.col(url)), "path": url_path(F.col(url))}
    judged = pages.withColumns(parts).withColumn("_judged", judge("host", "path"))
    return judged.withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged")
