"""Allow and block lists for URLs, as a trie over reversed host labels and path segments.

A rule is written ``host/path``. It fits the host and all its subdomains where
the URL's path starts with the rule's. Of all rules that fit, the longest
decides, whether it allows or blocks.
"""

from __future__ import annotations

import re
import string

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: a trie of this many rules takes about 500 MB in each worker; larger lists are refused
MAX_RULES = 1_000_000

ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Node:
    """Children by label or segment; ``paths`` is the root of a host's path trie.

    ``ends`` maps what may follow the last whole segment to the rule and its verdict.
    """
    __slots__ = ("children", "paths", "ends")

    def __init__(self) -> None:
        self.children: dict[str, Node] = {}
        self.paths: Node | None = None
        self.ends: dict[str, tuple[str, str]] = {}


def rule_trie(rules: list[tuple[str, str]]) -> Node:
    """Trie of (rule, verdict) pairs; of two equal rules the blocking one counts."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} are sent to every worker")
    root = Node()
    for rule, verdict in sorted(rules):  # "allow" sorts before "block", which replaces it
        host, _, path = rule.partition("/")
        node = root
        for label in reversed(host.translate(LOWER).split(".")):
            node = node.children.setdefault(label, Node())
        node.paths = node.paths or Node()
        node = node.paths
        *segments, rest = path.split("/")
        for segment in segments:
            node = node.children.setdefault(segment, Node())
        node.ends[rest] = (rule, verdict)
    return root


def _fits(node: Node, path: str):
    """Rules of one host that begin ``path``, which is given without its first slash."""
    while node:
        yield from (found for rest, found in node.ends.items() if path.startswith(rest))
        segment, slash, path = path.partition("/")
        node = node.children.get(segment) if slash else None


def longest_match(root: Node, host: str, path: str) -> tuple[str, str] | None:
    """The longest rule that fits, with its verdict; a URL without a path fits none."""
    best, node = None, root
    for label in reversed(host.split(".")):
        node = node.children.get(label)
        if node is None:
            break
        if node.paths and path.startswith("/"):
            best = max([*([best] if best else []), *_fits(node.paths, path[1:])],
                       key=lambda found: len(found[0]), default=None)
    return best


def judge_url(spark: SparkSession, url: Column, rules: list[tuple[str, str]], default: str = ALLOW) -> Column:
    """Struct of host, path, rule and verdict for a URL.

    The host is in lower case for A to Z. A null URL, or one without ``://``,
    has an empty host and path. Without a fitting rule, ``rule`` is null and
    the verdict is ``default``.
    """
    shared = spark.sparkContext.broadcast(rule_trie(rules))

    @F.arrow_udf("host string, path string, rule string, verdict string")
    def judge(urls: pa.Array) -> pa.Array:
        rows = []
        for text in urls.to_pylist():
            found = ADDRESS.search(text or "")
            host, path = (found[1].translate(LOWER), found[2]) if found else ("", "")
            rows.append((host, path, *(longest_match(shared.value, host, path) or (None, default))))
        names = ["host", "path", "rule", "verdict"]
        return pa.StructArray.from_arrays(
            [pa.array([row[k] for row in rows], pa.string()) for k in range(4)], names)

    return judge(url)
