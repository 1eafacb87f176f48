"""The operations applied to the tables of a folder, with the settings for production.

Each function takes ``(spark, base_dir)``, reads ``<base_dir>/<table>.parquet``
whole and returns one row per document, vector or repeated passage.
Texts and token ids stay in the operations; these results carry their digests.
The folder with the tokenizer files is named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import byte_pairs, chat, lines, merkle, mixing, neighbours, passages, periodic, simhash, suffixes, token_files, toxicity, vectors
from fleetlens.sources.io import read_table
from fleetlens.sources.paths import fresh_dir

TOXIC_FROM = 0.3
SHINGLE_WORDS, MAX_BITS = 3, 3
# Signs that tell kinds of text apart.
TOPIC_MARKERS = {"tables": r"\|", "code": r"[{}\[\];=<>]", "legal": r"[Ll]icen[cs]e|[Cc]opyright|[Ww]arranty"}
# Sources by the square root of their size, a little more of the smaller languages and topics.
MIX_TARGETS = {"source": 0.5, "lang": {"en": 6, "de": 1.5, "fr": 1.5, "es": 1.5}, "topic": 0.9}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every passage of ``documents`` that occurs again, exactly or nearly, with its first occurrence."""
    return passages.repeated_passages(read_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each fiftieth vector its five nearest among all others."""
    table = read_table(spark, base_dir, "embeddings")
    return neighbours.nearest(table, table.where("vec_id % 50 = 0"), k=5)


def mix(docs: DataFrame) -> DataFrame:
    """``docs`` mixed by source, language and topic."""
    dimensions = {"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.topic_of(F.col("text"), TOPIC_MARKERS, "prose")}
    return mixing.mix(docs, dimensions, MIX_TARGETS)


def mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document the probability that gives the sample its target mix, and whether it is in the sample."""
    docs = mix(read_table(spark, base_dir, "documents"))
    return docs.select("doc.doc_id", "source", "lang", "topic", "tokens", "probability", "sampled")


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Toxicity from 0 to 1 of the text column, learnt from the labels that are not held out."""
    open_labels = labels.where(~held_out() & F.col("toxic").isNotNull())
    prior = open_labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = toxicity.train(docs, open_labels.where("toxic = 1"), docs.where(~held_out()), prior, TOXIC_FROM)
    return toxicity.scorer(docs, model)("text")


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity score, whether it was held out, and whether it is taken for toxic."""
    docs = read_table(spark, base_dir, "documents")
    score = toxicity_score(docs, read_table(spark, base_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document its lines, how many of them go, and a digest of the text that stays."""
    kept = lines.drop_repeated_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"), counts=True)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def formatted_conversations(events: DataFrame) -> DataFrame:
    """For each conversation of a chat log, what its formatted text says about turns and loss mask when it is read back."""
    done = chat.render(chat.final_messages(events))
    read = done.select("conv_id", "formatted", chat.turns(F.col("formatted")).alias("turns"), chat.masked_text(F.col("formatted"), F.col("loss_mask")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it is in."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"), SHINGLE_WORDS, MAX_BITS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's number of near duplicates, its group, and whether it stays for the group."""
    return vectors.near_duplicates(read_table(spark, base_dir, "embeddings"), threshold=0.95)


def token_ids(docs: DataFrame) -> DataFrame:
    """``(doc_id, token_ids, n_tokens)``: every document's byte-level token ids."""
    encode = byte_pairs.encoder(docs.sparkSession, tokenizer_file("byte_bpe_50k.json"))
    return docs.select("doc_id", encode("text").alias("token_ids")).withColumn("n_tokens", F.size("token_ids").cast("long"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document its number of byte-level tokens and digests of the ids and of the text decoded from them."""
    both = byte_pairs.round_trip(spark, tokenizer_file("byte_bpe_50k.json"))
    coded = read_table(spark, base_dir, "documents").select("doc_id", both("text").alias("coded")).select("doc_id", "coded.*")
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def token_file_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' token ids to binary files and return what the files hold of each document."""
    folder = fresh_dir(spark, "token-files")
    docs = read_table(spark, base_dir, "documents")
    token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, folder=folder, width=2)
    # Packed ids are digested without a second Python worker for each task.
    found = token_files.read_token_files(spark, folder, packed=True)
    n_tokens = F.expr("octet_length(token_ids) div 4")
    return found.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))


def periodic_documents(docs: DataFrame) -> DataFrame:
    """For each document its runs of repeated phrases, the strongest one, and digests of all runs and of the text without them."""
    found = docs.select("doc_id", periodic.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    line = lambda run: F.concat_ws(",", run["start"].cast("string"), run["length"].cast("string"), run["period"].cast("string"))
    told = F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), "")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(told, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document how much of it stood earlier in the corpus, 100 bytes or more at a time, and a digest of the rest."""
    found = suffixes.drop_repeated_strings(read_table(spark, base_dir, "documents"), span=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def verified_documents(recorded: DataFrame, present: DataFrame) -> DataFrame:
    """Each document of ``recorded`` with its proof from a hash tree, and whether ``present`` still holds it unchanged."""
    checked = merkle.verify(merkle.manifest(recorded), present)
    proof = F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256")
    return checked.select("doc_id", F.col("hash").alias("leaf"), "subroot", "root", proof, "folded_root", "verified")
