"""Ready-made jobs: each reads whole tables of a folder and returns its result.

Texts, spans and windows are condensed to counts and SHA-256 digests, so that
results can be compared without keeping the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popcover.llm import bpe, chat, html_text, language, mixing, phrases, pii, quality, resample, secrets, simhash, spans, topk, urls
from popcover.llm.words import words
from popcover.sources.tables import read_table

#: Allowed and blocked parts of the web; the longest rule that fits decides.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def _span_digests(found: DataFrame, column: str, kinds: tuple[str, ...]) -> DataFrame:
    base = F.filter(column, lambda s: s["base"])
    return found.select("doc_id", *[spans.base_count(F.col(column), k).alias(f"n_{k}") for k in kinds],
                        F.sha2(spans.span_list(base), 256).alias("base_sha256"), spans.span_list(F.col(column)).alias("spans"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, by kind and place."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return _span_digests(pii.find_pii(docs, pii.train()), "pii", ("email", "ip", "card", "phone"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and credentials in every document, by kind and place."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return _span_digests(secrets.find_secrets(docs, secrets.common_words(docs)), "secrets", ("assign", "access", "hex"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Chats formatted into training windows, then read back from them.

    ``turns_sha256`` covers role, line break, text and line break of every
    turn; ``loss_sha256`` the texts under the loss mask, one after another.
    """
    windows = F.col("windows")
    read = chat.format_chats(turns).select(
        "conv_id", F.flatten(F.transform(windows, chat.read_turns)).alias("turns"),
        F.array_join(F.flatten(F.transform(windows, chat.read_loss)), "").alias("loss"),
        F.aggregate(windows, F.lit(0).cast("long"), lambda n, w: n + F.length(w["text"])).alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's url is allowed or blocked, and by which rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return urls.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the labelled documents and whether they are good."""
    return read_table(spark, data_dir, "labels").where("quality is not null").selectExpr("doc_id", "quality = 1 AS good")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = quality.judge(docs, quality.learn_ratio(docs, quality_labels(spark, data_dir)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    ranks = bpe.read_ranks(ranks_path())
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokens = bpe.decode(bpe.encode(docs, ranks).drop("text"), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a mixture in which small sources are read more often:
    one row per reading, with its pass and its place in the training order."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs, F.size(words(F.col("text")))).select("doc_id", "source", "epoch", "position")


def nearest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 highest inner products of every 50th vector with all others."""
    rows = read_table(spark, data_dir, "embeddings").where(topk.usable(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    found = topk.top_k(rows.where(F.col("vec_id") % 50 == 0), rows, 5, "vec_id", "vector")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of every language whose words most belong together."""
    return phrases.find_phrases(read_table(spark, data_dir, "documents").select("lang", "text"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that
    name theirs; ``held_out`` marks the documents that nothing was learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = language.train(docs.where("not held_out"))
    return language.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document resembles the benchmark texts, and the rank of
    the 5 in a hundred that are drawn in proportion to it."""
    return resample.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
