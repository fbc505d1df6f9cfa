"""Allow and block rules for URLs, looked up in a cascade of Bloom filters.

The first filter holds the listed rules. The second holds those other keys of
the corpus that the first takes for listed, the third the rules that the second
takes for unlisted, and so on until nothing is mistaken. As every key that the
corpus can ask for was tried, membership is exact, without a join per URL.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketlens.llm.text import U64, mix, run_hashes, utf8
from marketlens.session import cut_lineage, new_work_dir

_PROBES, _PAGE = 4, 32768


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z lower-cased, and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    path = rest[end:]
    cut = min((i for i in map(path.find, "?#") if i >= 0), default=len(path))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    return host, path[:cut]


def rule_keys(host: str, path: str, path_lengths: Sequence[int]) -> list[str]:
    """Every rule that would fit, the longest first; of equally long ones, the one with the longer host."""
    labels = host.split(".") if host else []
    hosts = [".".join(labels[k:]) for k in range(len(labels))]
    keys = [(h, path[:n]) for h in hosts for n in path_lengths if len(path) >= n]
    return [h + p for h, p in sorted(keys, key=lambda x: (-len(x[0]) - len(x[1]), -len(x[0])))]


def _hashes(keys: Sequence[str]) -> np.ndarray:
    data, offsets = utf8(pa.array(keys, pa.string()))
    return run_hashes(data[offsets[0] : offsets[-1]], offsets[:-1] - offsets[0], offsets[1:] - offsets[0])


class Cascade:
    """Levels of (bits, number of bits); each level hashes keys its own way."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    @staticmethod
    def slots(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
        return np.stack([mix(keys + U64((level * _PROBES + k + 1) * 0x9E3779B97F4A7C15 % 2**64)) % U64(bits) for k in range(_PROBES)]).astype(np.int64)

    def held(self, keys: np.ndarray, level: int) -> np.ndarray:
        bits = self.levels[level]
        slots = self.slots(keys, level, 8 * len(bits))
        return ((bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1).all(axis=0)

    def listed(self, keys: np.ndarray) -> np.ndarray:
        """Whether keys are listed; exact for the keys that the cascade was built from."""
        out, open_ = np.zeros(len(keys), bool), np.ones(len(keys), bool)
        for level in range(len(self.levels)):
            open_ &= self.held(keys, level)
            out[open_] = level % 2 == 0
        return out


def _filter(keys: DataFrame, level: int, bits: int) -> np.ndarray:
    """The level's bits, set by tasks and merged by pages."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Cascade.slots(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64), level, bits).reshape(-1)
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(found) + 1)], ["slot"])

    out = np.zeros((bits // _PAGE, _PAGE // 8), np.uint8)
    for row in keys.mapInArrow(slots, "slot long").groupBy(F.bitmap_bucket_number("slot").alias("page")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).toLocalIterator():
        out[row.page - 1] = np.frombuffer(row.bits, np.uint8)
    return out.reshape(-1)


def build_cascade(listed: DataFrame, others: DataFrame, bits_per_key: int = 16) -> Cascade:
    """A cascade that tells the hashes in ``listed`` from those in ``others``."""
    cascade, work = Cascade(), new_work_dir(listed.sparkSession, "cascade")
    inside, outside = listed, others
    while True:
        level = len(cascade.levels)
        count = inside.count()
        if level and not count:
            return cascade
        bits = _PAGE * max(1, -(-count * bits_per_key // _PAGE))
        cascade.levels.append(_filter(inside, level, bits))

        def mistaken(batches: Iterator[pa.RecordBatch], level: int = level, cascade: Cascade = cascade) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(cascade.held(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64), level)))

        inside, outside = cut_lineage(outside.mapInArrow(mistaken, "key long"), f"{work}/{level}"), inside


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``host``, ``path``, the longest fitting ``rule`` and its ``verdict``.

    ``rules`` are (verdict, host and path), such as ``("block", "example.com/en/")``.
    A rule fits its host and all subdomains where the URL's path starts with
    the rule's. URLs without a fitting rule, null ones included, have a null
    rule and the verdict ``default``. A rule may be repeated, but one that is both
    allowed and blocked is an error.
    """
    rules = list(dict.fromkeys(rules))
    if contradictory := sorted({rule for verdict, rule in rules if verdict == "allow"} & {rule for verdict, rule in rules if verdict == "block"}):
        raise ValueError(f"rules both allowed and blocked: {', '.join(contradictory)}")
    spark = pages.sparkSession
    lengths = sorted({len(rule) - len(rule.partition("/")[0]) for _, rule in rules})
    names = {verdict: [rule for v, rule in rules if v == verdict] for verdict in ("allow", "block")}

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {k for url in batch["url"] for k in rule_keys(*split_url(url), lengths)}
            yield pd.DataFrame({"key": _hashes(list(found)).view(np.int64)})

    def table(rows: list[str]) -> DataFrame:
        return spark.createDataFrame([(int(k),) for k in _hashes(rows).view(np.int64)], "key long")

    urls = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"))
    allowed, blocked = table(names["allow"]), table(names["block"])
    every = allowed.unionAll(blocked)
    asked = cut_lineage(urls.select("url").mapInPandas(keys, "key long").distinct().join(every, "key", "left_anti"), new_work_dir(spark, "url-keys"))
    cascades = spark.sparkContext.broadcast((build_cascade(every, asked), build_cascade(blocked, allowed)))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        listed, block = cascades.value
        for batch in batches:
            parts = [split_url(url) for url in batch["url"]]
            fits = [rule_keys(host, path, lengths) for host, path in parts]
            flat = _hashes([k for x in fits for k in x])
            known, bad, at, rule, verdict = listed.listed(flat).tolist(), block.listed(flat).tolist(), 0, [], []
            for x in fits:
                first = next((k for k in range(len(x)) if known[at + k]), None)
                rule.append(None if first is None else x[first])
                verdict.append(default if first is None else "block" if bad[at + first] else "allow")
                at += len(x)
            yield pd.DataFrame({"page_id": batch["page_id"], "host": [h for h, _ in parts], "path": [p for _, p in parts], "rule": rule, "verdict": verdict})

    return urls.mapInPandas(judge, "page_id long, host string, path string, rule string, verdict string")
