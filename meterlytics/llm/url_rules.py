"""URL filtering with many pattern rules: an index on each rule's rarest literal word.

Running every regular expression on every URL does not scale with the number of rules. Each
rule names words that any URL it matches must hold. The rule is filed under the one of these
that fewest URLs hold, the words of a URL fetch the rules filed under them, and only those
run their regular expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.sources.tables import table_path

_WORD = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in host + path; ``words`` are literal words of every match."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    rank: int = 0


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with all its subdomains and a path prefix, written ``host/path``.

    Longer sites outrank shorter ones. The last word of the path may be cut off in a URL
    (``/en`` also starts ``/english``), so only words closed by a separator are literal words.
    """
    host, _, path = site.partition("/")
    closed = path if not path or not path[-1].isalnum() else re.sub(r"[^\W_]+$", "", path)
    return Rule(site, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}/{re.escape(path)}", tuple(_WORD.findall(f"{host}/{closed}")), len(site))


#: Languages and sites that the crawl takes or leaves.
SITE_RULES = (
    site_rule("allow", "com/"),
    site_rule("block", "example.com/en/"),
    site_rule("allow", "www.example.com/en/"),
    site_rule("block", "net/es/"),
    site_rule("block", "net/fr/"),
)

#: Pages that hold no prose: they are blocked unless a site rule decides.
PAGE_RULES = tuple(
    Rule(f"page:{w}", "block", rf"(?ai)/{w}(?:[/.\-_]|$)", (w,), -1)
    for w in ("login", "signin", "logout", "signup", "register", "cart", "checkout", "search", "tag", "tags", "feed", "rss", "porn", "xxx", "casino", "viagra", "torrent", "warez")
)


def split_urls(pages: DataFrame) -> DataFrame:
    """``page_id``, ``host`` and ``path`` of each URL; both empty without ``://``.

    The host runs from the first ``://`` to a slash, question mark, hash sign or the end, with A
    to Z lower-cased; the path from there to a question mark, hash sign or the end.
    """
    url = F.col("url").cast("string")
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rows = pages.select("page_id", F.coalesce(rest, F.lit("")).alias("_rest"))
    host = F.regexp_extract("_rest", r"^([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return rows.select("page_id", F.translate(host, upper, upper.lower()).alias("host"), F.regexp_extract("_rest", r"^[^/?#]*([^?#]*)", 1).alias("path"))


def _url_words(host: str, path: str) -> set[str]:
    return {w.lower() for w in _WORD.findall(f"{host} {path}")}


def word_counts(urls: DataFrame, rules: tuple[Rule, ...]) -> dict[str, int]:
    """For each literal word of the rules, the number of URLs that hold it.

    Only words of the rules are counted, so the result is bounded by the rules.
    """
    wanted = {w.lower() for r in rules for w in r.words}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, int] = defaultdict(int)
        for batch in batches:
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True):
                for w in _url_words(host, path) & wanted:
                    seen[w] += 1
        yield pa.RecordBatch.from_pydict({"word": pa.array(seen, pa.string()), "n": pa.array(seen.values(), pa.int64())})

    counts = urls.select("host", "path").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"]: r["n"] for r in counts.collect()}


def rule_index(rules: tuple[Rule, ...], counts: dict[str, int]) -> dict[str, list[Rule]]:
    """Rules by their rarest literal word, ties to the longer, then the smaller word; rules without words under ''."""
    index: dict[str, list[Rule]] = defaultdict(list)
    for rule in rules:
        words = {w.lower() for w in rule.words}
        index[min(words, key=lambda w: (counts.get(w, 0), -len(w), w), default="")].append(rule)
    return dict(index)


def apply_rules(urls: DataFrame, rules: tuple[Rule, ...], default: str = "allow") -> DataFrame:
    """``urls`` (page_id, host, path) with the deciding ``rule`` and its ``verdict``.

    The matching rule of the highest rank decides, on a tie the one whose name sorts first;
    without a match ``rule`` is NULL and ``verdict`` is ``default``. Rules are an argument held
    in memory, so their index is sent to every task; URLs are never shuffled.
    """
    index = rule_index(rules, word_counts(urls, rules))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filed = {w: [(r, re.compile(r.pattern)) for r in found] for w, found in index.items()}
        always = filed.pop("", [])
        for batch in batches:
            names, verdicts = [], []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True):
                url = host + path
                candidates = [*always, *(c for w in _url_words(host, path) if w in filed for c in filed[w])]
                hits = [r for r, pattern in candidates if pattern.search(url)]
                best = min(hits, key=lambda r: (-r.rank, r.name), default=None)
                names.append(best and best.name)
                verdicts.append(best.verdict if best else default)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(verdicts, pa.string())], names=["page_id", "host", "path", "rule", "verdict"])

    kind = urls.schema["page_id"].dataType.simpleString()
    return urls.select("page_id", "host", "path").mapInArrow(match, f"page_id {kind}, host string, path string, rule string, verdict string")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with its host, path, the site rule that fits it and the verdict.

    ``rule`` names site rules only; a page rule that decides is in ``page_rule``.
    """
    judged = apply_rules(split_urls(spark.read.parquet(table_path(tables_dir, "pages"))), SITE_RULES + PAGE_RULES)
    by_page = F.col("rule").startswith("page:")
    return judged.select("page_id", "host", "path", F.when(~by_page, F.col("rule")).alias("rule"), "verdict", F.when(by_page, F.col("rule")).alias("page_rule"))
