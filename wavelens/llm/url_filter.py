"""Allow and block rules for URLs, looked up in a sorted array of digests."""

from __future__ import annotations

import atexit
import os
import shutil
import string
import tempfile
import uuid
from collections.abc import Iterable
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRY = np.dtype([("digest", "<u8"), ("at", "<u8"), ("size", "<u4"), ("block", "?")])
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))


def write_digests(rules: Iterable[tuple[str, str]], folder: str) -> tuple[str, list[tuple[int, int]]]:
    """Writes (verdict, rule) pairs as an array sorted by digest and the rules' full text.

    Returns the files' common path and the rules' shapes: labels of the host, characters of the path.
    A rule that is both allowed and blocked is blocked.
    """
    verdicts: dict[str, bool] = {}
    for verdict, rule in rules:
        verdicts[rule] = verdicts.get(rule, False) or verdict == "block"
    path = os.path.join(folder, f"rules-{uuid.uuid4().hex}")
    entries = np.zeros(len(verdicts), ENTRY)
    shapes, at = set(), 0
    with open(f"{path}.text", "wb") as text:
        for entry, (rule, block) in zip(entries, verdicts.items(), strict=True):
            stored = rule.encode()
            text.write(stored)
            entry["digest"], entry["at"], entry["size"], entry["block"] = (
                xxhash.xxh64_intdigest(stored), at, len(stored), block)
            at += len(stored)
            host, slash, rest = rule.partition("/")
            shapes.add((host.count(".") + 1, len(slash + rest)))
    np.save(f"{path}.npy", np.sort(entries, order="digest"))
    return path, sorted(shapes)


class DigestArray:
    """The files of ``write_digests``, mapped into memory: all tasks of a machine share the pages."""

    def __init__(self, path: str) -> None:
        self.entries = np.load(f"{path}.npy", mmap_mode="r")
        self.digests = self.entries["digest"]
        self.text = (np.memmap(f"{path}.text", np.uint8, "r") if os.path.getsize(f"{path}.text")
                     else np.zeros(0, np.uint8))

    def find(self, keys: list[str]) -> np.ndarray:
        """The entry of each key, or -1.  Equal digests count only if the stored text is equal too."""
        encoded = [k.encode("utf-8", "replace") for k in keys]
        digests = np.fromiter(map(xxhash.xxh64_intdigest, encoded), np.uint64, len(keys))
        found = np.full(len(keys), -1)
        first = np.searchsorted(self.digests, digests)
        last = np.searchsorted(self.digests, digests, "right")
        for i in np.flatnonzero(last > first):
            for at in range(first[i], last[i]):
                entry = self.entries[at]
                stored = self.text[int(entry["at"]):int(entry["at"]) + int(entry["size"])]
                if stored.tobytes() == encoded[i]:
                    found[i] = at
        return found


@cache
def _mapped(name: str) -> DigestArray:
    return DigestArray(SparkFiles.get(name))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL, both empty if it is null or has no ``://``."""
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.regexp_replace(url, "(?s)^.*?://", "")), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return (F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def url_verdicts(urls: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict`` (columns of these names are replaced).

    A rule such as ``example.org/en/`` fits its host and all subdomains if the URL's path begins with
    the rule's; the longest rule that fits decides.  A URL that no rule fits is not on the list and
    is allowed, with a null ``rule``.

    Executors fetch the rules as files and map them into memory, so a list of many millions costs a
    task only the pages its searches touch.  A URL is looked up once per shape of rule, not per rule.
    """
    spark = urls.sparkSession
    folder = os.path.realpath(tempfile.mkdtemp(prefix="wavelens-rules-"))
    atexit.register(shutil.rmtree, folder, True)
    path, shapes = write_digests(rules, folder)
    for kind in ("npy", "text"):
        spark.sparkContext.addFile(f"{path}.{kind}")
    name = os.path.basename(path)

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        digests = _mapped(name)
        rule, verdict = [None] * len(hosts), ["allow"] * len(hosts)
        best = [(-1, -1)] * len(hosts)
        split = [h.split(".") for h in hosts]
        for labels, size in shapes:
            rows = [i for i, p in enumerate(paths) if len(split[i]) >= labels and len(p) >= size]
            ends = [".".join(split[i][-labels:]) for i in rows]
            keys = [end + paths.iloc[i][:size] for i, end in zip(rows, ends, strict=True)]
            for i, end, key, at in zip(rows, ends, keys, digests.find(keys), strict=True):
                if at >= 0 and (len(key), len(end)) > best[i]:
                    best[i] = len(key), len(end)
                    rule[i] = key
                    verdict[i] = "block" if digests.entries["block"][at] else "allow"
        return pd.DataFrame({"rule": pd.Series(rule, dtype=object), "verdict": verdict})

    host, url_path = host_and_path(F.col(url))
    judged = urls.withColumns({"host": host, "path": url_path}).withColumn("rule", judge("host", "path"))
    return judged.withColumn("verdict", F.col("rule.verdict")).withColumn("rule", F.col("rule.rule"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return url_verdicts(pages, RULES).select("page_id", "host", "path", "rule", "verdict")
