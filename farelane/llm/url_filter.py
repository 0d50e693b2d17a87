"""Judge URLs by a list of host and path rules held in a sorted digest array.

A rule such as ``example.com/de/`` names a host and the start of a path.  It
fits URLs of that host and its subdomains whose path starts that way; of several
fitting rules the longest decides, and of equally long ones that with the longer host.

The rules become a file, or several where they are many: their 64-bit digests in
ascending order, and behind them the rule strings.  Spark ships the files to each
executor, where all tasks memory-map them.  A batch of URLs turns into the digests of every host suffix and
path start that a rule could have, which one vectorised binary search looks up;
a hit counts only if the stored string equals the looked-up one, so digests that
collide do no harm.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.work_tables import free_name, new_path
from farelane.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"

#: Rules of the registered job, as (rule, verdict).
PAGE_RULES = (
    ("net/", BLOCK),
    ("example.net/en/", ALLOW),
    ("example.com/de/", BLOCK),
    ("org/fr/", ALLOW),
)

#: Most bytes of rules in a file; more rules go into further files.
MAX_INDEX_BYTES = 1 << 30

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with
    A-Z lower-cased; empty for null and for text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text between the host and the next ``?`` or ``#``; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode())


def _rank(rule: str | None) -> tuple[int, int]:
    """Of the rules that fit a URL, the one with the highest rank decides."""
    return (len(rule), len(rule.partition("/")[0])) if rule is not None else (-1, -1)


def build_rule_indexes(rules: Iterable[tuple[str, str]], most_bytes: int = MAX_INDEX_BYTES) -> Iterator[bytes]:
    """The rules as one or more blocks of bytes, each with a JSON line of facts, the
    sorted digests, where each string ends, the verdicts, and the strings.

    Of a rule given twice the last verdict holds.  A rule without ``/`` fits
    every path of its host."""
    held = sorted((_digest(rule), rule, verdict) for rule, verdict in dict(rules).items())
    start, size = 0, 0
    for k, (_, rule, _) in enumerate(held):
        own = 17 + len(rule.encode())
        if k > start and size + own > most_bytes:
            yield _index_block(held[start:k])
            start, size = k, 0
        size += own
    yield _index_block(held[start:])


def _index_block(held: list[tuple[int, str, str]]) -> bytes:
    texts = [rule.encode() for _, rule, _ in held]
    facts = {
        "rules": len(held),
        "path_lengths": sorted({len(rule) - rule.index("/") if "/" in rule else 0 for _, rule, _ in held}),
        "host_labels": max((rule.partition("/")[0].count(".") + 1 for _, rule, _ in held), default=0),
    }
    head = json.dumps(facts).encode()
    head += b" " * (-(len(head) + 1) % 8) + b"\n"
    return b"".join(
        (
            head,
            np.array([digest for digest, _, _ in held], np.uint64).tobytes(),
            np.cumsum([len(t) for t in texts], dtype=np.int64).tobytes(),
            np.array([verdict == BLOCK for _, _, verdict in held], np.uint8).tobytes(),
            *texts,
        )
    )


class RuleIndex:
    """The memory-mapped index of one file."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            head = f.readline()
        facts, at = json.loads(head), len(head)
        self.count, self.path_lengths, self.host_labels = facts["rules"], facts["path_lengths"], facts["host_labels"]
        data = np.memmap(path, np.uint8, "r")
        self.digests = data[at : at + 8 * self.count].view(np.uint64)
        self.ends = data[at + 8 * self.count : at + 16 * self.count].view(np.int64)
        self.blocks = data[at + 16 * self.count : at + 17 * self.count]
        self.texts = data[at + 17 * self.count :]

    def text(self, i: int) -> str:
        return self.texts[self.ends[i - 1] if i else 0 : self.ends[i]].tobytes().decode()

    def judge(self, hosts: Iterable[str], paths: Iterable[str]) -> list[tuple[str | None, str | None]]:
        """For each URL the longest fitting rule and its verdict, or a pair of None."""
        asked: list[str] = []
        owners: list[int] = []
        found: list[tuple[str | None, str | None]] = []
        for n, (host, path) in enumerate(zip(hosts, paths, strict=True)):
            found.append((None, None))
            starts = [path[:k] for k in self.path_lengths if k <= len(path)]
            labels = host.split(".")[-self.host_labels :] if host else []  # no rule has a longer host
            for k in range(len(labels)):
                suffix = ".".join(labels[k:])
                asked += [suffix + start for start in starts]
                owners += [n] * len(starts)
        if not asked or not self.count:
            return found
        digests = np.array([_digest(a) for a in asked], np.uint64)
        left, right = (np.searchsorted(self.digests, digests, side) for side in ("left", "right"))
        for q in np.flatnonzero(left < right):
            n, rule = owners[q], asked[q]
            for i in range(left[q], right[q]):
                if self.text(i) == rule and _rank(rule) > _rank(found[n][0]):
                    found[n] = (rule, BLOCK if self.blocks[i] else ALLOW)
        return found


def judge_by_all(indexes: Iterable[RuleIndex], hosts: Iterable[str], paths: Iterable[str]) -> list[tuple[str | None, str | None]]:
    """As :meth:`RuleIndex.judge`, by the rules of all ``indexes``."""
    judged = [index.judge(hosts, paths) for index in indexes]
    return [max(found, key=lambda f: _rank(f[0])) for found in zip(*judged, strict=True)]


@lru_cache(maxsize=256)
def _opened(name: str) -> RuleIndex:
    return RuleIndex(SparkFiles.get(name))


def ship_rules(spark: SparkSession, rules: Iterable[tuple[str, str]], most_bytes: int = MAX_INDEX_BYTES) -> list[str]:
    """Write the indexes to the shared folder and have Spark copy them to every
    executor, also to those that join later; returns their file names."""
    names = []
    for block in build_rule_indexes(rules, most_bytes):
        path = new_path(spark, "url-rules")
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        out = place.getFileSystem(spark._jsc.hadoopConfiguration()).create(place)
        out.write(bytearray(block))
        out.close()
        spark.sparkContext.addFile(path)
        names.append(path.rsplit("/", 1)[1])
    return names


def judge_urls(
    rows: DataFrame, url: str, keep: list[str], rules: Iterable[tuple[str, str]], default: str = ALLOW, most_bytes: int = MAX_INDEX_BYTES
) -> DataFrame:
    """Columns ``keep`` of every row, then ``host``, ``path``, ``rule`` and ``verdict``.

    A URL that no rule fits, null and text without ``://`` among them, has a
    null rule and the verdict ``default``.  Repeated rows are judged alike, an
    empty table gives an empty one, and columns outside ``keep`` are not read.  Where
    ``keep`` has one of the four names, the new column gets a ``_`` before its own."""
    names = ship_rules(rows.sparkSession, rules, most_bytes)
    kept = rows.select(*keep)
    host, path, rule, verdict = (free_name(kept, name) for name in ("host", "path", "rule", "verdict"))

    def judged(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        indexes = [_opened(name) for name in names]
        for hosts, paths in batches:
            yield pd.DataFrame(judge_by_all(indexes, hosts, paths), columns=["rule", "verdict"], dtype=object)

    judge = F.pandas_udf(judged, "rule string, verdict string")
    split = rows.select(*keep, url_host(F.col(url)).alias(host), url_path(F.col(url)).alias(path))
    found = free_name(split, "_found")
    return split.withColumn(found, judge(host, path)).select(
        *keep, host, path, F.col(found)["rule"].alias(rule), F.coalesce(F.col(found)["verdict"], F.lit(default)).alias(verdict)
    )


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge_urls(read_table(spark, source_dir, "pages"), "url", ["page_id"], PAGE_RULES)
