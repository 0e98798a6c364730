"""From raw documents to packed training sequences.

Each stage is one operator of :mod:`eventide.llm`.  It gets what the stage before
kept, and is written out before the next one starts, so a failed run can go on
from the last stage that ended.  Every stage but the last returns the columns
of ``documents``.  The near-duplicate stage adds ``_corpus_row``, by which later
stages tell documents apart: several may share a ``doc_id`` or have none.  A
column of that name is taken to hold such numbers; all others pass unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.decontamination import benchmark_leaks
from eventide.llm.encoding import tokenizer_file
from eventide.llm.packing import pack_documents
from eventide.llm.quality import keep_good
from eventide.llm.scratch import Scratch
from eventide.llm.simhash import near_duplicate_groups
from eventide.llm.suffix_array import remove_repeated_strings
from eventide.llm.texts import documents


_ROW = "_corpus_row"


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row, in the order of ``doc_id``."""
    if _ROW in docs.columns:
        return docs
    # Written, as the numbers would change if the rows were sorted again.
    ordered = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    return Scratch(spark, "numbered").save(ordered.withColumn(_ROW, F.monotonically_increasing_id()), "rows")


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Reject documents that are too short, repeat themselves or surprise a language model."""
    return keep_good(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each near-duplicate group, one without only if none has any.

    Adds ``_corpus_row``, a number of its own for each document, in the order of ``doc_id``.
    """
    rows = _numbered(spark, docs)
    groups = near_duplicate_groups(_by_row(rows), shingle=3, distance=2)
    return rows.join(groups.where("doc_id = component_id").select(F.col("doc_id").alias(_ROW)), _ROW, "left_semi").select(rows.columns)


def _by_row(docs: DataFrame) -> DataFrame:
    """The texts with their numbers in place of ``doc_id``, and all other columns as ``row``."""
    return docs.select(F.col(_ROW).alias("doc_id"), "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut 200-byte strings that stand in more than one place out of the texts.

    Every document stays, with what is left of its text; characters cut in half
    go, and ``n_chars`` follows the text.
    """
    cut = remove_repeated_strings(_by_row(_numbered(spark, docs)), length=200)
    text = F.when(F.octet_length("kept") == F.col("n_bytes"), F.col("kept").cast("string")).otherwise(
        F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    )
    columns = {c: F.col(f"document.row.`{c}`") for c in docs.columns if c != "text"} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.char_length(text).cast(docs.schema["n_chars"].dataType)
    return cut.select([columns[c].alias(c) for c in docs.columns])


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = _numbered(spark, docs)
    leaks = benchmark_leaks(_by_row(rows), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return rows.join(leaks.select(F.col("doc_id").alias(_ROW)).distinct(), _ROW, "left_anti").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=2048)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", one_of_each_group),
    ("repeated strings", cut_repeated_strings),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``source_dir`` and return the packed pieces."""
    scratch, docs = Scratch(spark, "corpus"), documents(spark, source_dir)
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
