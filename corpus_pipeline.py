"""From raw documents to packed training sequences.

``run(spark, root)`` applies the stages to the documents table below ``root``. Each stage
is a function of (spark, docs, root); its result is written as Parquet to the shared
checkpoint folder and read back as the next one's ``docs``. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import language, near_duplicates, packing, rules, tokens
from headway.session import materialize
from headway.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Least part of its language's usual score that a text must reach. Where a language has thousands of characters, texts usually score low.
KNOWN_SHARE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without a letter, and texts that read like none of the corpus's languages.

    What a language's texts usually score is the median of its labelled documents. Without any labels, all texts with a letter stay.
    """
    filters = language.learn_filters(docs)
    if not filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(COLUMNS)
    found = materialize(language.identify_languages(docs, filters, COLUMNS), "identified-documents")
    usual = found.where("lang = lang_pred").groupBy("lang_pred").agg(F.percentile_approx("score", 0.5).alias("usual"))
    known = found.where(F.col("lang_pred") != language.UNDETERMINED).join(F.broadcast(usual), "lang_pred", "left")  # a row per language
    return known.where(F.col("score") >= KNOWN_SHARE * F.coalesce("usual", F.lit(1.0))).select(COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that break a rule of the current quality policy."""
    return rules.apply_policy(rules.rule_ledger(docs, [*COLUMNS])).where("kept").select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the first one as the table is read.

    Rows are told apart by a number of their own, since ids may be missing or occur more than once.
    """
    numbered = materialize(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "numbered-documents")
    dropped = near_duplicates.near_duplicate_groups(numbered, "row").where("NOT kept").select("row")
    return numbered.join(dropped, "row", "left_anti").select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences; one row per piece."""
    return packing.pack_documents(docs, tokens.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of the documents that all stages keep."""
    docs = spark.read.parquet(table_path(root, "documents"))
    *filters, (_, last) = STAGES
    for name, stage in filters:
        docs = materialize(stage(spark, docs, root), f"pipeline-{name}")
    return last(spark, docs, root)
