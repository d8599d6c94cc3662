"""Which web pages to leave out, judged by their address alone.

Rules decide first.  For other pages, the host's name is split into the words
it was made of ("cheappills" into "cheap" and "pills"): of all ways to split
it, the one whose words are most frequent, by a unigram model and Viterbi's
algorithm.  Naive Bayes then weighs the words of host and path.

Word counts and weights stay in stored tables, whatever their size.  Hosts and
pages are dealt into small groups, and each group fetches only the entries that
it needs.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier.llm.text import UPPER
from dossier.session import materialize

LONGEST = 24  # letters in a word of a host name
GROUP = 100  # hosts or pages that look up their words together
NAME = re.compile(r"[^\W\d_]+")
# Words that mark a host or a page's text as unwanted; such pages teach the classifier the rest.
UNWANTED = (
    "adult ads banner bet bets betting bingo bonus casino cheap click coupon dating escort farm gambling jackpot "
    "keygen loan loans lottery pharmacy pill pills poker porn replica seo sex slots spam track viagra warez win xxx"
).split()

# A text is unwanted from so many of these words on, if they are also such a share of all its words.
LEAST_UNWANTED, SHARE_UNWANTED = 5, 0.05


def host_of(url: Column) -> Column:
    """After the first "://" up to "/", "?", "#" or the end, A to Z lower-cased; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, UPPER.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to "?", "#" or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass(frozen=True)
class Rules:
    """(rule, verdict) pairs such as ("example.net/en/", "allow")."""

    rules: Sequence[tuple[str, str]]
    by_host: dict[str, list[tuple[str, str, str]]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for rule, verdict in self.rules:
            host, slash, path = rule.partition("/")
            self.by_host.setdefault(host, []).append((slash + path, rule, verdict))

    def match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule for the host or a domain above it whose path begins the page's."""
        labels = host.split(".")
        found = [
            (rule, verdict)
            for k in range(len(labels))
            for start, rule, verdict in self.by_host.get(".".join(labels[k:]), ())
            if path.startswith(start)
        ]
        return max(found, key=lambda x: len(x[0]), default=(None, None))


class Splitter:
    """Splits joined words; ``counts`` says how often each known word occurs, ``total`` how often all do."""

    def __init__(self, counts: dict[str, int], total: int | None = None):
        total = total or sum(counts.values()) + 1
        self.cost = {w: math.log(total / n) for w, n in counts.items()}
        self.unknown = math.log(total)

    def split(self, name: str) -> tuple[str, ...]:
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            # An unknown word costs more with each letter, so known words win where they cover a name.
            best.append(min(
                (best[start][0] + self.cost.get(name[start:end], self.unknown + 3.0 * (end - start)), start)
                for start in range(max(0, end - LONGEST), end)
            ))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1] : end])
            end = best[end][1]
        return tuple(words[::-1])


@dataclass(frozen=True)
class Model:
    counts: DataFrame  # (word, n): known words
    total: int  # of all n, and 1
    weights: DataFrame  # (word, weight): log odds of an unwanted page
    prior: float


def _is_unwanted(text: Column, unwanted: Sequence[str]) -> Column:
    """Whether a page's running text is full of ``unwanted`` words; false without text."""
    found = F.regexp_count(F.lower(text), F.lit(rf"(?<!\p{{L}})(?:{'|'.join(map(re.escape, unwanted))})(?!\p{{L}})"))
    return F.coalesce((found >= LEAST_UNWANTED) & (found >= SHARE_UNWANTED * F.regexp_count(text, F.lit(r"\p{L}+"))), F.lit(False))


def _path_words(path: str) -> list[str]:
    return [f"/{w.lower()}" for w in NAME.findall(path)]


def _group(rows: DataFrame, *columns: str) -> Column:
    """The number of a row's group, by a hash of ``columns``."""
    return F.pmod(F.xxhash64(*columns), F.lit(rows.count() // GROUP + 1))


def _looked_up(rows: DataFrame, needs: Callable[..., set[str]], table: DataFrame) -> DataFrame:
    """(rows, known) for each ``group`` of ``rows``: its rows, and the entries of ``table`` that it needs."""
    columns = [c for c in rows.columns if c != "group"]

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: set[tuple[int, str]] = set()
            for group, *row in zip(*(c.to_pylist() for c in batch.columns)):
                found.update((group, w) for w in needs(*row))
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())], ["group", "word"])

    read = [c for c in columns if c in ("host", "path", "own")]
    known = rows.select("group", *read).mapInArrow(words, "group long, word string").distinct().join(table.toDF("word", "value"), "word")
    known = known.groupBy("group").agg(F.map_from_entries(F.collect_list(F.struct("word", "value"))).alias("known"))
    return rows.groupBy("group").agg(F.collect_list(F.struct(*columns)).alias("rows")).join(known, "group", "left").select("rows", "known")


def _with_host_words(pages: DataFrame, counts: DataFrame, total: int) -> DataFrame:
    """Add ``own``, the words that the host's name was made of."""

    def parts(host: str) -> set[str]:
        return {n[k:end] for n in NAME.findall(host) for k in range(len(n)) for end in range(k + 1, min(len(n), k + LONGEST) + 1)}

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, known in zip(batch.column(0), batch.column(1)):
                splitter = Splitter(dict(known.as_py() or ()), total)
                hosts = [r["host"] for r in rows.as_py()]
                own = [[w for name in NAME.findall(host) for w in splitter.split(name)] for host in hosts]
                yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(own, pa.list_(pa.string()))], ["host", "own"])

    hosts = materialize(pages.select("host").distinct(), "hosts")
    hosts = _looked_up(hosts.withColumn("group", _group(hosts, "host")), parts, counts)
    return pages.join(materialize(hosts.mapInArrow(split, "host string, own array<string>"), "host-words"), "host")


def train(pages: DataFrame, unwanted: Sequence[str] = UNWANTED) -> Model:
    """Learn from all ``pages`` (host, path, and the page's running text as text).

    All words of the texts up to 24 letters, words between hyphens in host
    names and the ``unwanted`` ones make up the vocabulary for splitting.  Pages
    count as unwanted if such a word is in their host's name or their text is
    full of them; what else their addresses hold is learned from them.
    """
    spark = pages.sparkSession
    whole_words = F.regexp_extract_all(F.lower("text"), F.lit(r"(?<!\p{L})\p{L}{2,24}(?!\p{L})"), F.lit(0))
    words = pages.select(F.explode(whole_words).alias("word"))
    parts = pages.filter("host like '%-%'").select(F.explode(F.regexp_extract_all("host", F.lit(r"(?<=-)\p{L}+|\p{L}+(?=-)"), F.lit(0))).alias("word"))
    counts = materialize(words.unionByName(parts).groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("words")).first()
    middle = max(1, size["n"] // (size["words"] + 1))
    counts = counts.filter(~F.col("word").isin(*unwanted)).unionByName(spark.createDataFrame([(w, middle) for w in set(unwanted)], "word string, n long"))
    total = counts.agg(F.sum("n")).first()[0] + 1
    bad = frozenset(unwanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for own, path, unwanted_text in zip(*(c.to_pylist() for c in batch.columns)):
                label = unwanted_text or not bad.isdisjoint(own)
                seen.update((w, label) for w in own + _path_words(path))
                seen["", label] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in seen], pa.string()), pa.array([k[1] for k in seen], pa.bool_()), pa.array(list(seen.values()), pa.int64())], ["word", "bad", "n"]
            )

    read = _with_host_words(pages.select("host", "path", _is_unwanted(F.col("text"), unwanted).alias("unwanted")), counts, total).select("own", "path", "unwanted")
    table = materialize(read.mapInArrow(count, "word string, bad boolean, n long").groupBy("word").agg(
        *[F.coalesce(F.sum(F.when(F.col("bad") == b, F.col("n"))), F.lit(0)).alias(c) for c, b in (("bad", True), ("good", False))]
    ), "page-words")
    sizes = table.agg(*[F.sum(F.when(F.col("word") != "", F.col(c))).alias(c) for c in ("bad", "good")], F.count(F.lit(1)).alias("words")).first()
    all_ = {c: (sizes[c] or 0) + sizes["words"] + 1 for c in ("bad", "good")}
    weight = F.log((F.col("bad") + 1) / all_["bad"]) - F.log((F.col("good") + 1) / all_["good"])
    seen = {r["word"]: r for r in table.filter(F.col("word").isin("", *unwanted)).collect()}
    # Also where no page has the word yet.
    new = [(w, math.log(all_["good"] / all_["bad"]) + math.log(10)) for w in bad - seen.keys()]
    weights = table.filter("word <> ''").select("word", weight.alias("weight")).unionByName(spark.createDataFrame(new, "word string, weight double"))
    pages_of = (seen[""]["bad"], seen[""]["good"]) if "" in seen else (0, 0)
    return Model(counts, total, weights, math.log((pages_of[0] + 1) / (pages_of[1] + 1)))


def judge(pages: DataFrame, model: Model, rules: Rules, id_col: str = "page_id") -> DataFrame:
    """``pages`` (id_col, host, path) with rule, verdict and the words that were read.

    verdict is ``block`` or ``allow``.  A page without host is allowed unless a
    rule fits; the score is the log odds that the page is unwanted.
    """
    prior = model.prior

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, known in zip(batch.column(0), batch.column(1)):
                columns, weights, rows = part.values.flatten(), dict(known.as_py() or ()), []
                for host, path, own in zip(*(c.to_pylist() for c in columns[1:])):
                    rule, verdict = rules.match(host, path)
                    own = own + _path_words(path)
                    score = prior + sum(weights.get(w, 0.0) for w in own)
                    rows.append((rule, verdict or ("block" if own and score > 0 else "allow"), score, " ".join(own)))
                kinds = (pa.string(), pa.string(), pa.float64(), pa.string())
                yield pa.RecordBatch.from_arrays([*columns[:3], *(pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds))], names)

    names = [id_col, "host", "path", "rule", "verdict", "score", "words"]
    kind = pages.schema[id_col].dataType.simpleString()
    read = _with_host_words(pages.select(id_col, "host", "path"), model.counts, model.total).select(id_col, "host", "path", "own")
    read = materialize(read, "pages-read")
    read = read.withColumn("group", _group(read, id_col, "host", "path"))
    return _looked_up(read, lambda host, path, own: {*own, *_path_words(path)}, model.weights).mapInArrow(
        decide, f"`{id_col}` {kind}, host string, path string, rule string, verdict string, score double, words string"
    )
