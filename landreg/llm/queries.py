"""Every training-data operator over a table folder, as a function of ``(spark, root)``.

``root`` holds ``documents``, ``embeddings`` and ``pages`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landreg.llm import collocations, language, mixture, near_text, near_vectors, nearest, packing, personal_data, quality_ranking, secret_scan, sharding, token_alignment, warc
from landreg.tables import load

SHARDS = 16
PHRASES_PER_LANGUAGE = 2000


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _span_report(found: DataFrame, base: tuple[str, ...]) -> DataFrame:
    """Per row of (doc_id, spans): counts and a digest of the spans of the ``base`` kinds, and all spans as text."""

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(_listed(of(*base)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def _held_out() -> Column:
    """True for the quarter of all documents that no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of several permitted lengths holding every document."""
    return packing.pack(load(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, predicted from its text; a quarter of the documents is held out of training."""
    docs = load(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = _held_out()
    model = language.fit(docs.where(~held_out))
    return language.predict(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with the shard it would have after one more shard was added."""
    tree = sharding.even_tree(SHARDS)
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("long").alias("size")
    docs = load(spark, root, "documents").select("doc_id", size, F.crc32(text).alias("text_crc32"))
    return sharding.shard_documents(docs, tree).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(F.col("doc_id"), sharding.with_shard(tree, SHARDS)).alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mixture of all sources by weight takes from each document."""
    drawn = mixture.with_copies(load(spark, root, "documents"), keep=("doc_id", "source"))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts per kind and all spans."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    return _span_report(personal_data.with_personal_data(docs), ("email", "ip", "card", "phone"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by three quarters or more."""
    return near_text.near_duplicate_groups(load(spark, root, "documents"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts per kind and all spans."""
    return _span_report(secret_scan.find_secrets(load(spark, root, "documents")), ("assign", "access", "hex"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every vector whose id is divisible by 20."""
    vectors = load(spark, root, "embeddings")
    return nearest.nearest(vectors.where(F.col("vec_id") % 20 == 0), vectors)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more."""
    return near_vectors.near_duplicate_vectors(load(spark, root, "embeddings"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives and read back, equal pages stored once."""
    return warc.round_trip(load(spark, root, "pages"))


def aligned_tokens(spark: SparkSession, root: str, byte_level_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """Every document's tokens of two vocabularies in aligned groups, with how common the links between them are."""
    docs = load(spark, root, "documents")
    files = byte_level_path or token_alignment.tokenizer_file("byte_bpe_50k.json"), piece_path or token_alignment.tokenizer_file("piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = token_alignment.align(docs, *files).select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links")
    return token_alignment.link_statistics(aligned)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by its text, learned from labelled ones; a quarter of the documents is held out of training."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    model = quality_ranking.fit(docs.where(~_held_out()), load(spark, root, "labels"))
    good = (F.col("score") >= quality_ranking.CUT).cast("int").alias("predicted")
    return quality_ranking.score(docs, model).select("doc_id", _held_out().alias("held_out"), "score", good)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words keep together most."""
    return collocations.collocations(load(spark, root, "documents"), PHRASES_PER_LANGUAGE)
