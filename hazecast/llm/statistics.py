"""What a corpus consists of, to watch it from one preparation to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CORPUS_STATISTICS_SQL = """
SELECT source, lang, count(*) AS documents, CAST(sum(coalesce(length(text), 0)) AS BIGINT) AS characters,
  count(*) FILTER (WHERE text IS NOT NULL AND place > 1) AS duplicates
FROM (SELECT *, row_number() OVER (PARTITION BY text ORDER BY doc_id, source, lang) AS place FROM documents)
GROUP BY source, lang
"""


def corpus_statistics(documents: DataFrame) -> DataFrame:
    """Documents, characters and duplicates per ``source`` and ``lang``, each of which may be NULL.

    Characters are code points. A duplicate is a document whose exact text also stands in
    one with a smaller ``doc_id``, whatever that one's source or language. A NULL text has no
    characters and is no duplicate; an empty one can be. An empty table gives no rows.

    Copies are counted per text, source and language before anything is compared, so a
    text that makes up much of the corpus is a few rows by then.
    """
    pair = ["source", "lang"]
    read = documents.select(*pair, "doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("digest"), F.char_length("text").alias("length"))
    texts = read.groupBy(*pair, "digest").agg(
        F.count("*").alias("documents"), F.sum("length").alias("characters"), F.min("doc_id").alias("first")
    )
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), *pair))
    later = F.when(F.col("digest").isNull(), 0).otherwise(F.col("documents") - (place == 1).cast("int"))
    return texts.withColumn("duplicates", later).groupBy(*pair).agg(
        F.sum("documents").alias("documents"),
        F.coalesce(F.sum("characters"), F.lit(0)).alias("characters"),
        F.sum("duplicates").alias("duplicates"),
    )
