"""The operators applied to the tables of one folder.

Each job takes ``(spark, folder)`` and reads whole tables: ``documents``
(doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and
``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import importance, knn_join, sharding, token_files, url_filter
from shelfwise.llm.decontaminate import contaminated
from shelfwise.llm.language_model import LanguageModel
from shelfwise.llm.licenses import find_licenses
from shelfwise.llm.near_dedup import near_duplicates
from shelfwise.llm.source_mix import mix_sources
from shelfwise.llm.toxicity import Lexicon, fit_lexicon, pick_labelled

SHARDS = 8
SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Words in host names of unwanted sites, by the usual categories of block lists.
UNWANTED_HOSTS = {
    "adult": "adult cams erotic escort escorts fetish hentai hookup milf naked nude nudes porn porno sex sexy webcams xxx",
    "gambling": "baccarat bet bets betting bingo blackjack bookmaker casino casinos gamble gambling jackpot lottery poker roulette slots wager",
    "medicines and drugs": "cannabis cialis kratom pharmacy pill pills steroids viagra vape weed xanax",
    "malware and fraud": "botnet exploit hacked keylogger malware phish phishing ransomware scam spyware trojan virus",
    "pirated goods": "crack cracked cracks keygen nulled pirate replica serials torrent torrents warez",
    "advertising and spam": "ad ads adserver advert adverts affiliate banners clickbait doubleclick popunder popup spam spammer tracker tracking",
    "loans and quick money": "forex loans payday",
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def checksum(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, group, members``: every document with the smallest doc_id of its near-duplicates."""
    return near_duplicates(table(spark, folder, "documents"))


def deal_into_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot; shards differ by one document at most."""
    docs = table(spark, folder, "documents")
    digest = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"), checksum(F.col("text")).alias("text_crc32")
    )
    return sharding.shard_documents(digest, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.col("_shard").alias("shard"),
        F.col("_slot").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def label_hosts(pages: DataFrame) -> DataFrame:
    """``url, label``: 1 where a word of the host is in ``UNWANTED_HOSTS``, else 0.

    Hosts that only have such a word of four letters or more inside another one
    are of doubtful standing; their label is null, so nothing is learned from them.
    """
    unwanted = sorted({w for line in UNWANTED_HOSTS.values() for w in line.split()})
    host = url_filter.host_of(F.col("url"))
    sure = F.arrays_overlap(F.split(host, "[^a-z]+"), F.array(*map(F.lit, unwanted)))
    doubtful = host.rlike("|".join(w for w in unwanted if len(w) > 3))
    return pages.select("url", F.when(sure, 1).when(~doubtful, 0).alias("label"))


def judge_urls(spark: SparkSession, folder: str, labelled: DataFrame | None = None) -> DataFrame:
    """Every page's host, path, rule and verdict; the classifier judges where no rule fits.

    It learns from ``labelled`` (url, label: 1 for unwanted), or else from :func:`label_hosts`.
    """
    pages = table(spark, folder, "pages").select("page_id", "url")
    host = url_filter.host_of(F.col("url"))
    model = url_filter.UrlClassifier.fit(label_hosts(pages) if labelled is None else labelled)
    judged = model.unwanted(pages).withColumn("host", host).withColumn("path", url_filter.path_of(F.col("url")))
    judged = judged.withColumn("rule", url_filter.matching_rule(F.col("host"), F.col("path"), list(URL_RULES)))
    ruled = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in URL_RULES.items()])
    learned = F.when(F.col("_unwanted") >= 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(ruled, learned).alias("verdict"), F.col("_unwanted").alias("unwanted"))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids, read them back, and return each one's place, length and checksum."""
    return token_files.read_tokens(token_files.write_tokens(table(spark, folder, "documents"), tokenizer_file()))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best-scoring other vectors for each vector whose id is divisible by 50."""
    return knn_join.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each document's words a mix of 150 % of all words takes, and its source's target."""
    taken = mix_sources(table(spark, folder, "documents"), SOURCE_WEIGHTS).words_taken()
    return taken.select(
        "doc_id",
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        F.col("_taken").alias("taken"),
    )


def draw_quality_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The four fifths of all documents that importance resampling draws towards text labelled as good."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    good = labels.where("quality = 1").select(F.col("doc_id").alias("_good")).distinct()
    # Labels grow with the documents; the same join at every size keeps the plan predictable.
    docs = docs.select("doc_id", "text").join(good.hint("merge"), F.col("doc_id") == F.col("_good"), "left")
    return importance.resample(docs, F.col("_good").isNotNull(), share=0.8)


def held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxic_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """Learned from the labelled documents that aren't held out."""
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    return fit_lexicon(pick_labelled(table(spark, folder, "documents"), labels))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity from 0 to 1."""
    score = toxic_lexicon(spark, folder).score(F.col("text"))
    scored = table(spark, folder, "documents").select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, exact or edited."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in all documents."""
    return find_licenses(table(spark, folder, "documents"))


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability, by a model learned from nine documents in ten."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    model = LanguageModel.fit(docs.where(~apart))
    return model.score(docs).select(
        "doc_id", apart.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
