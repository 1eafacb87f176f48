"""From raw documents to a tokenised training corpus, in five stages.

Each stage takes ``(spark, docs, base_dir)``, where ``docs`` is what the stage
before kept and ``base_dir`` holds the tables, and returns a DataFrame. All
but the last return the columns of ``docs``. Between stages the documents are
stored, so a lost executor never costs more than one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import lines, queries, simhash
from fleetlens.llm.tables import stored
from fleetlens.sources.io import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    score = queries.toxicity_score(docs, read_table(spark, base_dir, "labels"))
    return docs.where(score < queries.TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the lines that an earlier document holds too, and count the characters anew."""
    kept = lines.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sample the documents to the target weights of sources, languages and topics."""
    return queries.mix(docs).where("sampled").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode every document to token ids: ``doc_id``, ``token_ids``, ``n_tokens``."""
    return queries.token_ids(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
