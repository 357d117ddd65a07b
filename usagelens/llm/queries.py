"""Each operator of this package applied to the whole tables of a data folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm import (
    bit_sliced_search,
    decontamination,
    language_id,
    linked_secrets,
    near_duplicates,
    orchard_clusters,
    personal_data,
    piece_codec,
    quality_network,
    repeated_passages,
    token_alignment,
    url_templates,
    warc_archive,
)
from usagelens.llm.storage import stored
from usagelens.session import configure, work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, in windows of ten words."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    marked = decontamination.mark_overlaps(docs, _table(spark, data_dir, "benchmark"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80 % alike."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), words=2)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 200 or more that occur again."""
    cut = repeated_passages.remove_repeats(_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x.end - x.start)
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _span_digests(found: DataFrame, spans_col: str, base: tuple[str, ...]) -> DataFrame:
    """Per document the number of spans of each base kind, a hash of these, and all spans as kind:start:end."""

    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def number(kind: str):
        return F.size(F.filter(spans_col, lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[number(kind) for kind in base],
        F.sha2(listed(F.filter(spans_col, lambda x: x.kind.isin(*base))), 256).alias("base_sha256"),
        listed(F.col(spans_col)).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, and how much of each common kind."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    return _span_digests(found, "personal_data", ("email", "ip", "card", "phone"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by models learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    test = language_id.held_out(F.col("doc_id"))
    models = language_id.train(docs.where(~test))
    found = language_id.identify(docs.select("doc_id", "text"), models)
    return found.select("doc_id", test.alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, by a network trained on labels outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    test = language_id.held_out(F.col("doc_id"))
    network = quality_network.train(docs, _table(spark, data_dir, "labels").where(~test))
    scored = quality_network.score_quality(docs, network, into="score")
    return scored.select("doc_id", test.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the highest integer inner product for every 20th vector."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", bit_sliced_search.quantise(F.col("embedding")).alias("vector"))
    index = stored(bit_sliced_search.build_index(vectors, "vec_id", "vector"), "index")
    return bit_sliced_search.top_k(index, vectors.where("vec_id % 20 = 0"), "vec_id", "vector", k=20)


def piece_model(path: str | None = None) -> piece_codec.PieceModel:
    """The model in ``path``, by default the 32k BPE model in the folder TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        return piece_codec.PieceModel(file.read())


def encoded_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, and whether decoding them gives its text again."""
    model = piece_model(model_path)
    encoded = piece_codec.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), model)
    decoded = piece_codec.decode(encoded, model)
    return decoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("same_text"),
        "piece_ids",
    )


def archived_pages(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """All pages written to WARC files, repeated payloads as revisits, and read back from them."""
    pages = _table(spark, data_dir, "pages")
    path = archive_dir or work_dir(spark, "warc")
    warc_archive.write_archive(pages, path)
    return warc_archive.read_archive(spark, path).select(
        F.col("record").alias("page_id"),
        "payload_bytes",
        F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


#: Rules that hold whatever a page's template says.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to fetch: by the longest rule that fits, else by their host's path templates."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_templates.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "template", "purity")


def linked_secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, single ones and the parts of credentials."""
    found = linked_secrets.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    return _span_digests(found, "secrets", ("assign", "access", "hex"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings in 8 clusters after 10 rounds, with the spread of each cluster and of all."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", orchard_clusters.grid(F.col("embedding"), 64).alias("vector"))
    start = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    found = orchard_clusters.cluster(vectors, "vec_id", "vector", k=8, rounds=10, start_order=start)
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    centroid = F.element_at(F.lit(hashes).cast("array<string>"), F.col("cluster") + 1)
    return orchard_clusters.with_inertia(found).select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", centroid.alias("centroid_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut every document, and how usual their links are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        first = token_alignment.ByteLevelTokenizer(file.read())
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        second = token_alignment.PieceTokenizer(file.read())
    aligned = token_alignment.align(_table(spark, data_dir, "documents").select("doc_id", "text"), first, second)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    weighed = token_alignment.weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
