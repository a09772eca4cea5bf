"""Which sites a text names, and whether retrieval finds documents about them."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capacity_kb.functions.classify import ratio
from capacity_kb.session import ship_package

_WORD = re.compile(r"[^\W_]")


def compared(text: Column | str) -> Column:
    """The form in which names and texts are compared: lower case, trimmed, white space as single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def bounded_parts(text: str, longest: int) -> list[dict]:
    """Parts of a text, up to a length, with no letter or digit directly before or after and no space at their ends."""
    inner = [bool(_WORD.match(c)) for c in text]
    starts = [i for i, c in enumerate(text) if c != " " and (i == 0 or not inner[i - 1])]
    ends = {j for j in range(1, len(text) + 1) if text[j - 1] != " " and (j == len(text) or not inner[j])}
    return [{"start": i, "end": j, "name": text[i:j]} for i in starts for j in range(i + 1, min(i + longest, len(text)) + 1) if j in ends]


def _parts_of(longest: int, together: int = 20000):
    """A ``mapInArrow`` function from (key, text) to the parts of the texts, passed on some at a time, since they are many times as long."""
    def batch_of(keys: pa.Array, rows: list[int], parts: list[dict]) -> pa.RecordBatch:
        columns = [pa.array([x[c] for x in parts], kind) for c, kind in (("start", pa.int32()), ("end", pa.int32()), ("name", pa.string()))]
        return pa.RecordBatch.from_arrays([keys.take(pa.array(rows, pa.int64())), *columns], ["key", "start", "end", "name"])

    def run(batches):
        for batch in batches:
            rows, parts = [], []
            for row, text in enumerate(batch.column(1)):
                new = bounded_parts(text.as_py(), longest)
                rows += [row] * len(new)
                parts += new
                if len(parts) >= together:
                    yield batch_of(batch.column(0), rows, parts)
                    rows, parts = [], []
            yield batch_of(batch.column(0), rows, parts)
    return run


def named_sites(texts: DataFrame, key: str, text: str, names: DataFrame) -> DataFrame:
    """The sites that texts name, in order of code points: (key, sites). Texts that name none have no row.

    ``names`` has a column ``name`` in the compared form. A name within that of a longer site name doesn't count. Parts
    of the texts that could be names are looked up by a join, so there may be any number of sites.
    """
    ship_package(texts.sparkSession)
    longest = names.agg(F.max(F.length("name"))).first()[0] or 0

    schema = T.StructType([texts.select(key).schema[0], *[T.StructField(c, T.IntegerType()) for c in ("start", "end")], T.StructField("name", T.StringType())])
    found = texts.select(key, compared(text).alias("text")).where("text != ''").mapInArrow(_parts_of(longest), schema)
    found = found.join(names.select("name").distinct(), "name")
    spans = found.groupBy(key).agg(F.collect_list(F.struct("start", "end", "name")).alias("spans"))

    def inside(x: Column) -> Column:
        return F.exists("spans", lambda y: (y["start"] <= x["start"]) & (y["end"] >= x["end"]) & (y["end"] - y["start"] > x["end"] - x["start"]))

    own = F.filter("spans", lambda x: ~inside(x))
    return spans.select(key, F.array_sort(F.array_distinct(F.transform(own, lambda x: x["name"]))).alias("sites"))


def retrieval_relevance(questions: DataFrame, hits: DataFrame, index: DataFrame) -> DataFrame:
    """For questions that name sites, how many of their hits are about those sites, and how many documents are."""
    site = compared("warehouse")
    documents = index.select(site.alias("name")).where("name != ''").groupBy("name").agg(F.count(F.lit(1)).alias("documents"))
    named = named_sites(questions, "question_id", "question", documents)
    available = (named.select("question_id", F.explode("sites").alias("name")).join(documents, "name").groupBy("question_id")
                 .agg(F.sum("documents").alias("available")))
    about = F.coalesce(F.array_contains("sites", site), F.lit(False))
    counts = (hits.select("question_id", "warehouse").join(named, "question_id").groupBy("question_id")
              .agg(F.count(F.lit(1)).cast("int").alias("hits"), F.count_if(about).cast("int").alias("site_hits")))
    rows = named.join(available, "question_id").join(counts, "question_id", "left").na.fill(0, ["hits", "site_hits"])
    return rows.select("question_id", "sites", "hits", "site_hits", "available", ratio("site_hits", "hits").alias("precision"))


def numbers_in(text: Column | str) -> Column:
    """The numbers of a text, each once, without the commas between thousands."""
    plain = F.regexp_replace(text, "(?<=[0-9]),(?=[0-9]{3}(?![0-9]))", "")
    return F.array_distinct(F.regexp_extract_all(plain, F.lit(r"[0-9]+(?:\.[0-9]+)*"), F.lit(0)))


def answer_grounding(questions: DataFrame, answers: DataFrame, names: DataFrame) -> DataFrame:
    """Numbers and sites that a stored answer (question_id, context, answer) states but neither its context nor its
    question: (question_id, answer, unsupported_numbers, unsupported_sites, grounded).

    ``names`` has the site names in a column ``name``, in the compared form. Without an answer the last three are NULL.
    """
    rows = questions.select("question_id", "question").join(answers.select("question_id", "context", "answer"), "question_id", "left")
    texts = rows.select("question_id", F.inline(F.array(*[
        F.struct(F.lit(source).alias("source"), F.col(source).alias("text")) for source in ("question", "context", "answer")])))
    texts = texts.select(F.struct("question_id", "source").alias("of"), "text")
    found = named_sites(texts, "of", "text", names).select("of.*", "sites")
    stated = found.groupBy("question_id").agg(
        F.flatten(F.collect_list(F.when(F.col("source") == "answer", F.col("sites")))).alias("stated"),
        F.flatten(F.collect_list(F.when(F.col("source") != "answer", F.col("sites")))).alias("known"))
    none = F.array().cast("array<string>")
    sites = F.array_sort(F.array_except(F.coalesce("stated", none), F.coalesce("known", none)))
    known = F.concat(*[F.coalesce(numbers_in(source), none) for source in ("question", "context")])
    numbers = F.array_sort(F.array_except(numbers_in("answer"), known))
    rows = rows.join(stated, "question_id", "left").select("question_id", "answer", numbers.alias("unsupported_numbers"),
                                                           F.when(F.col("answer").isNotNull(), sites).alias("unsupported_sites"))
    both = F.size("unsupported_numbers") + F.size("unsupported_sites")
    return rows.withColumn("grounded", F.when(F.col("answer").isNotNull(), both == 0))


def _relevance_sql() -> str:
    from capacity_kb.operators.search import QUESTION_TOP_K_SEARCH_SQL
    form = "trim(regexp_replace(lower({}), '\\s+', ' ', 'g'))"
    hits = QUESTION_TOP_K_SEARCH_SQL.rsplit("SELECT", 1)[0]
    return hits + f""", h AS (SELECT question_id, {form.format('warehouse')} AS name FROM hr WHERE rank <= k),
d AS (SELECT {form.format('warehouse')} AS name, count(*) AS n FROM idx WHERE trim(warehouse) <> '' GROUP BY 1),
t AS (SELECT question_id, {form.format('question')} AS q FROM questions),
o AS (SELECT question_id, name, i AS a, i + length(name) AS b
      FROM t JOIN d ON contains(q, name), unnest(generate_series(1, length(q))) g(i)
      WHERE substr(q, i, length(name)) = name AND NOT regexp_matches(substr(' ' || q, i, 1), '[\\p{{L}}\\p{{N}}]')
        AND NOT regexp_matches(substr(q || ' ', i + length(name), 1), '[\\p{{L}}\\p{{N}}]')),
s AS (SELECT DISTINCT question_id, name FROM o
      WHERE NOT EXISTS (SELECT 1 FROM o p WHERE p.question_id = o.question_id AND p.a <= o.a AND p.b >= o.b AND p.b - p.a > o.b - o.a)),
r AS (SELECT question_id, list_sort(list(name)) AS sites, sum(n)::BIGINT AS available FROM s JOIN d USING (name) GROUP BY 1),
c AS (SELECT r.question_id, count(h.question_id)::INT AS hits, count(*) FILTER (WHERE list_contains(sites, h.name))::INT AS site_hits
      FROM r LEFT JOIN h USING (question_id) GROUP BY 1)
SELECT question_id, sites, hits, site_hits, available, CASE WHEN hits > 0 THEN site_hits::DOUBLE / hits END AS precision
FROM r JOIN c USING (question_id)
"""


RETRIEVAL_RELEVANCE_SQL = _relevance_sql()
