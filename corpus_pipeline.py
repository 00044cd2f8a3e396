"""Prepares a corpus for training: filter, deduplicate, mask secrets, and pack.

``run`` applies the stages in order. Each stage reads what its predecessor
wrote, so a failed run loses one stage at most, and a stage can be run alone.
All stages but the last return the columns of ``documents``, whatever these are
called: operations see a document as one column beside its text. A stage without
rows returns none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm import language, queries, secrets, simhash, toxicity
from hazecast.llm.packing import pack_documents
from hazecast.session import cut_lineage, table_path

#: Texts that resemble no learned language more than this are rejected.
LEAST_LANGUAGE_SCORE = 0.5
#: Shorter texts need proportionately less: the model learns from windows of this many bytes, and scores of less are flat.
LANGUAGE_BYTES = language.WINDOW


#: Documents that an executor hands to Python at once. They are long, and both sides hold each batch whole.
BATCH_DOCUMENTS = 500


def _whole(docs: DataFrame) -> DataFrame:
    """Each document as one column, and its text. The session hands on few documents at once from here on."""
    conf, setting = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(setting)) <= BATCH_DOCUMENTS:
        conf.set(setting, str(BATCH_DOCUMENTS))
    return docs.select(F.struct("*").alias("document"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose toxic passages make them toxic; empty and null texts stay."""
    scored = toxicity.score_toxicity(_whole(docs), queries.learn_toxicity(spark, sf_dir))
    return scored.where(F.col("toxicity.score") < toxicity.TOXIC_PROBABILITY).select("document.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents in no language that the model knows, and null, empty and other texts without a letter.

    If no document has a language to learn from, all stay.
    """
    model = queries.learn_language(spark, sf_dir)
    if not model.languages:
        return docs
    found = language.predict_language(_whole(docs), model)
    least = LEAST_LANGUAGE_SCORE * F.least(F.octet_length("text") / LANGUAGE_BYTES, F.lit(1.0))
    known = (F.col("language.name") != language.UNDETERMINED) & (F.col("language.score") >= least)
    return found.where(known).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Ids may be missing or repeated: rows are told apart by a key of their own,
    written once so that it stays the same. A row without an id is kept if no
    row of its group has one. Null texts and those without a word are one group.
    """
    keyed = cut_lineage(_whole(docs).withColumn("row", F.monotonically_increasing_id()), "keyed-documents")
    groups = simhash.near_duplicates(keyed.select(F.col("row").alias("doc_id"), "text"), queries.SHINGLE_WORDS, queries.FINGERPRINT_BITS)
    ids = keyed.select("row", F.col("document.doc_id").alias("doc_id"))
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(ids.hint("merge"), "row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return keyed.join(first.select("first.row").hint("merge"), "row", "left_semi").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mask; ``n_chars`` follows the new text. Null and empty texts stay as they are."""
    found = secrets.find_secrets(_whole(docs), secrets.fit_markov(secrets.labelled_strings(docs)))
    masked = found.withColumn("text", secrets.mask_spans(F.col("text"), F.col("secret_spans")))
    new = {name: F.col("document").getField(name) for name in docs.columns} | {"text": F.col("text")}
    if "n_chars" in new:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.size("secret_spans") > 0, length).otherwise(new["n_chars"])
    return masked.select(*(value.alias(name) for name, value in new.items()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 2048 ids, as pieces of documents with their ids; a null or empty text is its end id alone."""
    return pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name)
    return docs
