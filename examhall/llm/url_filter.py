"""Allow or block pages by URL: rules on hosts and paths first, a learned model for the rest."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examhall.llm.text import column_bytes, gram_codes, slices

LABELLED_URLS = Path(__file__).with_name("labelled_urls.tsv")
BITS = 14
LENGTHS = (3, 4, 5)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: str, path: str, rules: dict[str, list[tuple[str, str]]]) -> tuple[str, str] | None:
    """(rule, verdict) of the longest rule whose host is ``host`` or a parent of it and whose path begins ``path``."""
    best = None
    while host:
        for start, verdict in rules.get(host, ()):
            if path.startswith(start) and (best is None or len(host + start) > len(best[0])):
                best = (host + start, verdict)
        host = host.partition(".")[2]
    return best


def _grams(hosts: pa.Array, paths: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed character n-grams of hosts and of paths, each kind in its own range of codes, and their bounds."""
    found = []
    for column in (hosts, paths):
        for n in LENGTHS:
            data, bounds = column_bytes(column)
            found.append((gram_codes(data, bounds, n, BITS), bounds))
    return found


def _bags(hosts: pa.Array, paths: pa.Array) -> np.ndarray:
    rows = []
    for codes, bounds in _grams(hosts, paths):
        bag = np.zeros((len(hosts), (1 << BITS) + 1))
        np.add.at(bag, (np.repeat(np.arange(len(hosts)), np.diff(bounds)), codes), 1)
        rows.append(bag[:, :-1] / np.sqrt(np.maximum(np.diff(bounds), 1))[:, None])
    return np.hstack(rows)


def labelled_urls(file: Path = LABELLED_URLS) -> list[tuple[int, str, str]]:
    """(1 for block or 0 for allow, host, path) of the labelled table that comes with the library."""
    rows = [line.split("\t") for line in file.read_text(encoding="utf-8").splitlines()]
    return [(int(label == "block"), host, path) for label, host, path in rows]


def fit_urls(rows: list[tuple[int, str, str]], passes: int = 1000, rate: float = 4.0, decay: float = 2e-5) -> np.ndarray:
    """Weights of a logistic regression on the n-grams, the last one the bias; found by gradient descent."""
    labels, hosts, paths = zip(*rows)
    x, y = _bags(pa.array(hosts), pa.array(paths)), np.array(labels, float)
    weights, bias = np.zeros(x.shape[1]), 0.0
    for _ in range(passes):
        wrong = (1 / (1 + np.exp(-(x @ weights + bias))) - y) / len(y)
        weights -= rate * (x.T @ wrong + decay * weights)
        bias -= rate * wrong.sum()
    return np.append(weights, bias)


def _judge(batches: Iterator[pa.RecordBatch], weights: np.ndarray, rules: dict) -> Iterator[pa.RecordBatch]:
    each = np.pad(weights[:-1].reshape(2 * len(LENGTHS), -1), ((0, 0), (0, 1)))
    for batch in slices(batches, "host"):
        hosts, paths = batch.column("host"), batch.column("path")
        margin = np.full(batch.num_rows, weights[-1])
        for own, (codes, bounds) in zip(each, _grams(hosts, paths)):
            total = np.concatenate(([0.0], np.cumsum(own[codes])))
            margin += np.diff(total[bounds]) / np.sqrt(np.maximum(np.diff(bounds), 1))
        score = 1 / (1 + np.exp(-margin))
        found = [longest_rule(h, p, rules) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        verdicts = [rule[1] if rule else "block" if s >= 0.5 else "allow" for rule, s in zip(found, score)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), hosts, paths, pa.array([rule and rule[0] for rule in found], pa.string()),
             pa.array(verdicts, pa.string()), pa.array(score)], ["id", "host", "path", "rule", "verdict", "score"])


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], weights: np.ndarray, id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """Verdict on every URL: (id, host, path, rule, verdict, score), one row per input row.

    ``rules`` are (``allow`` or ``block``, host, path start). A rule covers its host and all subdomains;
    the longest one that fits decides. Where none fits, the URL is blocked when the model's ``score``
    (the chance that it should be) is 0.5 or more. A null URL or one without ``://`` has an empty host
    and path and gets the model's verdict. Other columns are ignored.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for verdict, host, start in rules:
        by_host.setdefault(host, []).append((start, verdict))
    shared = pages.sparkSession.sparkContext.broadcast((weights, by_host))
    urls = pages.select(F.col(id_column).alias("id"), host_of(F.col(url_column)).alias("host"),
                        path_of(F.col(url_column)).alias("path"))
    kind = urls.schema["id"].dataType.simpleString()
    return urls.mapInArrow(lambda it: _judge(it, *shared.value),
                           f"id {kind}, host string, path string, rule string, verdict string, score double") \
        .withColumnRenamed("id", id_column)
