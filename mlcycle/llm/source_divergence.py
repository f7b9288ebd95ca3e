"""Compare the sources of each language by the terms that enough documents use."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mlcycle.llm.shared import stored
from mlcycle.llm.wordhash import portions, texts
from mlcycle.sources.tables import read_table

#: Letters: ASCII ones in lower case, and every byte of other characters.  All else parts terms.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Places in the map of prefixes that stay; a fixed size, so that every task can hold it.
MAP_BITS = 1 << 26
#: Distinct counts that a task gathers before it passes them on.
GATHERED = 400_000
#: Counts that one task lays out as a table of terms by sources.
BLOCK = 200_000


def terms(text: bytes) -> list[bytes]:
    """The text's terms: runs of letters and non-ASCII characters, A-Z in lower case."""
    return text.translate(LETTERS).split()


def _level(before: int, length: int, staying, places: int, gathered: int):
    """Count documents per prefix of ``length`` bytes, and documents and occurrences per term that ends by then.

    Only terms longer than ``before`` bytes count whose prefix of that length
    stayed.  A chance hit in the map costs a count and is sorted out by it."""
    def place(lang: str, prefix: bytes) -> int:
        return xxhash.xxh3_64_intdigest(prefix, xxhash.xxh3_64_intdigest(lang.encode())) % places

    def stays(lang: str, prefix: bytes) -> bool:
        slot = place(lang, prefix)
        return bool(staying.value[slot >> 3] >> (slot & 7) & 1)

    def rows(found) -> pa.RecordBatch:
        columns, known = [[] for _ in range(6)], {}
        for (lang, source), (docs, times) in found.items():
            for term, n in docs.items():
                if before:
                    start = lang, term[:before]
                    if start not in known:
                        known[start] = stays(*start)
                    if not known[start]:
                        continue
                slot = None if source is not None else place(lang, term)
                for column, value in zip(columns, (lang, source, term, n, times[term], slot)):
                    column.append(value)
        kinds = pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64(), pa.int64()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                          names=["lang", "source", "term", "docs", "times", "slot"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(lambda: (Counter(), Counter()))
        for batch in portions(batches, "text"):
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(),
                                          texts(batch, "text")):
                every = [t for t in terms(text) if len(t) > before]
                own = set(every)
                docs, times = found[lang, source]  # terms that end here
                docs.update(t for t in own if len(t) <= length)
                times.update(t for t in every if len(t) <= length)
                found[lang, None][0].update({t[:length] for t in own if len(t) > length})
            if sum(len(docs) for docs, _ in found.values()) > gathered:
                yield rows(found)
                found.clear()
        yield rows(found)
    return run


def frequent_terms(docs: DataFrame, least_docs: int, first: int = 3, step: int = 2) -> DataFrame:
    """Find the terms that at least ``least_docs`` documents of a language use, level by level.

    ``docs`` has the columns ``lang``, ``source`` and ``text``, without nulls.
    The first level counts the documents of every prefix of ``first`` bytes.
    A prefix in too few documents is discarded with all that begins with it;
    the others are extended to ``step`` times the length, until every term
    that is left has ended.

    Returns ``lang``, ``source``, ``term`` and ``times``, how often the source uses it.
    """
    spark, before, length, levels = docs.sparkSession, 0, first, []
    staying = None
    while True:
        counts = stored(docs.mapInArrow(_level(before, length, staying, MAP_BITS, GATHERED),
                                        "lang string, source string, term binary, docs long, times long, slot long")
                        .groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("times").alias("times"),
                                                               F.first("slot").alias("slot")), "term-level")
        ended = counts.where("source is not null")
        enough = ended.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
        levels.append(ended.join(enough.select("lang", "term"), ["lang", "term"]))
        open_ = (counts.where((F.col("source").isNull()) & (F.col("docs") >= least_docs))
                 .groupBy(F.expr("slot div 64").alias("word"))
                 .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toArrow())
        if not open_.num_rows:
            break
        places = np.zeros(MAP_BITS // 64, "<i8")
        places[open_.column("word").to_numpy()] = open_.column("bits").to_numpy()
        staying = spark.sparkContext.broadcast(places.tobytes())
        before, length = length, length * step
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    return stored(found.select("lang", "source", F.col("term").cast("string").alias("term"), "times"), "frequent-terms")


def _share(times: str) -> Column:
    """Occurrences in billionths of all kept terms' ones, smoothed: an exact whole number above zero."""
    return F.expr(f"1 + (1000000000BD * ({times} + 5)) div (total + 5 * kept)")


def _distances(shares: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Sum the differences between all sources of a language over some of its terms."""
    groups = groups.sort_values("source")
    names, lowest = groups["source"].to_numpy(), groups["share"].to_numpy(np.int64)
    own = pd.Index(names).get_indexer(shares["source"])
    term, kinds = pd.factorize(shares["term"])
    share, far = shares["share"].to_numpy(np.int64), np.zeros((len(names), len(names)), np.int64)
    width = max(1, 4_000_000 // len(names))
    for start in range(0, len(kinds), width):
        mine = (term >= start) & (term < start + width)
        table = np.repeat(lowest[:, None], min(width, len(kinds) - start), 1)
        table[own[mine], term[mine] - start] = share[mine]
        for k, line in enumerate(table):
            far[k] += np.abs(table - line).sum(1)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": groups["lang"].iloc[0] if len(groups) else "", "source": names[one], "item": names[other],
                         "value": far[one, other]})


def audit(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", least_docs: int = 30,
          top: int = 50) -> DataFrame:
    """Show which sources of a language differ most, and by which terms.

    A source's share of a term is exact whole billionths, with five occurrences
    added to every kept term (see ``frequent_terms``), in the source and in
    its language alike.  Rows come in two parts, each ranked per language and source:

    * ``pair``: ``item`` is another source, ``value`` the sum of the differences
      between both sources' shares over all kept terms;
    * ``term``: ``item`` is one of the ``top`` terms that the source uses more than its
      language does, ``value`` the difference.

    Nulls in any of the three columns count as empty strings.  A source
    without terms is compared like any other; a language without kept terms
    has pairs with value 0.  Rows that repeat a document count again.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for name, c in (("lang", lang), ("source", source), ("text", text))])
    found = frequent_terms(rows, least_docs)
    kept = found.groupBy("lang").agg(F.count_distinct("term").alias("kept"), F.sum("times").alias("lang_total"),
                                     F.count("*").alias("counts"))
    groups = stored(rows.select("lang", "source").distinct()
                    .join(found.groupBy("lang", "source").agg(F.sum("times").alias("total")), ["lang", "source"], "left")
                    .join(kept, "lang", "left").na.fill(0), "term-sources")
    shares = found.join(groups, ["lang", "source"]).withColumn("share", _share("times"))

    usual = (found.groupBy("lang", "term").agg(F.sum("times").alias("times"))
             .join(kept.withColumnRenamed("lang_total", "total"), "lang").select("lang", "term", _share("times").alias("usual")))
    by_term = (shares.join(usual, ["lang", "term"]).where("share > usual")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                       (F.col("share") - F.col("usual")).alias("value")))

    blocks = F.floor(F.col("counts") / BLOCK) + 1
    tables = groups.select("lang", "source", F.expr("if(kept = 0, 0L, 1 + 5000000000BD div (total + 5 * kept))").alias("share"),
                           F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"))
    by_pair = (shares.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), blocks).alias("block"))
               .groupBy("lang", "block").cogroup(tables.groupBy("lang", "block"))
               .applyInPandas(_distances, "lang string, source string, item string, value long")
               .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
               .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (by_pair.withColumn("rank", F.row_number().over(order))
            .unionByName(by_term.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)))


def document_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the sources of every language differ, over all documents."""
    return audit(read_table(spark, base_dir, "documents"))


#: What ``document_sources`` returns, for DuckDB.
DOCUMENT_SOURCES_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
uses AS (SELECT id, lang, source, unnest(terms) AS term FROM docs),
vocabulary AS (SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT id) >= 30),
sizes AS (SELECT lang, count(*) AS v FROM vocabulary GROUP BY lang),
places AS (SELECT DISTINCT lang, source FROM docs UNION ALL SELECT DISTINCT lang, NULL FROM docs),
counts AS (
  SELECT lang, source, term, count(*) AS n FROM uses SEMI JOIN vocabulary USING (lang, term) GROUP BY ALL
  UNION ALL
  SELECT lang, NULL, term, count(*) FROM uses SEMI JOIN vocabulary USING (lang, term) GROUP BY lang, term),
totals AS (SELECT lang, source, sum(n) AS total FROM counts GROUP BY ALL),
shares AS (
  SELECT p.lang, p.source, t.term, coalesce(c.n, 0) AS n,
         1 + (1000000000::HUGEINT * (coalesce(c.n, 0) + 5)) // (coalesce(s.total, 0) + 5 * z.v)::HUGEINT AS share
  FROM places p JOIN vocabulary t USING (lang) JOIN sizes z USING (lang)
  LEFT JOIN counts c ON c.lang = p.lang AND c.source IS NOT DISTINCT FROM p.source AND c.term = t.term
  LEFT JOIN totals s ON s.lang = p.lang AND s.source IS NOT DISTINCT FROM p.source),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.share - y.share)), 0) AS value
  FROM places a JOIN places b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY ALL
  UNION ALL
  SELECT x.lang, x.source, 'term', x.term, x.share - y.share
  FROM shares x JOIN shares y ON y.lang = x.lang AND y.source IS NULL AND y.term = x.term
  WHERE x.source IS NOT NULL AND x.n > 0 AND x.share > y.share),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank
FROM ranked WHERE part = 'pair' OR rank <= 50
"""
