"""The corpus operators over a whole ``documents`` table.

Each function takes ``(spark, source_dir)``, applies one operator to every
document and returns a digest of its result per document: counts, spans,
fingerprints and checksums in place of the texts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.decontamination import benchmark_leaks
from eventide.llm.encoding import tokenizer_file
from eventide.llm.fill_in_middle import fill_in_middle, restored
from eventide.llm.language import identify_language, piece_probabilities
from eventide.llm.packing import pack_documents
from eventide.llm.quality import judge_quality
from eventide.llm.repeated_windows import remove_repeated_windows
from eventide.llm.simhash import near_duplicate_groups
from eventide.llm.suffix_array import remove_repeated_strings
from eventide.llm.texts import documents
from eventide.llm.token_counts import count_tokens, vocabulary_pieces
from eventide.llm.token_files import token_digests, write_tokens
from eventide.llm.toxicity import learn_grammar, score_toxicity
from eventide.llm.warc import archive_pages, archived_pages
from eventide.llm.whitening import fit_whitening, on_grid, squared_deviation
from eventide.session import scratch_dir


def held_out() -> Column:
    """Whether a document is one of the fifth that is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How toxic every document is, learned from the ``labels`` of those not held out.

    Returns ``doc_id, held_out, score, predicted``; ``predicted`` is 1 from a
    score of 0.5.
    """
    docs = documents(spark, source_dir)
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    scored = score_toxicity(docs, learn_grammar(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as grammar-compressed token files and read them back.

    Returns, from the files, ``doc_id, start, n_tokens, ids_crc32``.
    """
    path = scratch_dir(spark, "token-files")
    write_tokens(documents(spark, source_dir), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_digests(spark, path)


def language(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from those not held out.

    Returns ``doc_id, held_out, lang_pred, score``.
    """
    docs, vocabulary = documents(spark, source_dir), vocabulary_pieces()
    langs, p = piece_probabilities(docs.where(~held_out()), vocabulary)
    return identify_language(docs, vocabulary, langs, p).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words and unigram tokens every document has: ``doc_id, n_words, n_tokens``."""
    return count_tokens(documents(spark, source_dir), vocabulary_pieces())


def quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind each verdict.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, perplexity``.
    """
    return judge_quality(documents(spark, source_dir))


def contaminated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, start, similarity``."""
    return benchmark_leaks(documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document: ``doc_id, fingerprint, component_id``."""
    groups = near_duplicate_groups(documents(spark, source_dir), shingle=3, distance=2)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def packed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document goes in training sequences of 2048 tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    """
    return pack_documents(documents(spark, source_dir), tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=2048)


def repeated_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words left after removing 50-word windows that stand in an earlier document.

    Returns ``doc_id, n_words, n_removed, kept_sha256`` (of the kept words,
    joined by one space).
    """
    return remove_repeated_windows(documents(spark, source_dir), window=50).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes left after removing every 200-byte string that stands in more than one place.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.
    """
    return remove_repeated_strings(documents(spark, source_dir).select("doc_id", "text"), length=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def middles_last(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every document was rearranged for fill-in-the-middle training.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, output_sha256,
    restored_sha256``; the last is of the text rebuilt from the output.
    """
    digest = lambda column: F.sha2(column.cast("binary"), 256)
    return fill_in_middle(documents(spark, source_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"), digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )


def web_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all ``pages`` as WARC files and read the files back.

    Returns, from the files, ``page_id, payload_bytes, payload_digest,
    record_type, refers_to``.
    """
    path = scratch_dir(spark, "web-archive")
    archive_pages(spark.read.parquet(f"{source_dir}/pages.parquet"), path)
    return archived_pages(spark, path)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 32 strongest components of all ``embeddings``, whitened.

    Returns, per vector and component, ``vec_id, component, n, deviation,
    whitened, explained, identity_error``.
    """
    vectors = on_grid(spark.read.parquet(f"{source_dir}/embeddings.parquet").select("vec_id", "embedding"), "embedding")
    model = fit_whitening(vectors, components=32)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    values = model.apply(vectors.withColumn("deviation", squared_deviation(F.col("grid"), model)))
    return values.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.lit(model.explained.tolist()), F.col("at") + 1).alias("explained"),
        F.lit(model.identity_error(vectors)).alias("identity_error"),
    )
