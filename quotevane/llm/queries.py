"""Predefined queries that run the corpus operators on a directory of Parquet tables.

The tables are ``documents``, ``labels``, ``benchmark``, ``conversations``, ``pages`` and
``embeddings``. The ``TOKENIZER_DIR`` environment variable sets the vocabulary file's directory.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotevane.llm.chat import render_perspectives
from quotevane.llm.decontamination import find_contamination
from quotevane.llm.documents import drop_null_ids
from quotevane.llm.exact_dedup import TextIndex
from quotevane.llm.hard_negatives import mine_hard_negatives
from quotevane.llm.licences import scan_licences
from quotevane.llm.packing import PackingConfig, pack_by_retrieval, explode_pieces
from quotevane.llm.quality import QualityModel, fit_quality_model
from quotevane.llm.search import top_k
from quotevane.llm.simhash import cluster_near_duplicates
from quotevane.llm.spelling import SpellingConfig, group_spellings, extract_words
from quotevane.llm.token_files import (
    SequenceFormat,
    read_token_files,
    write_token_files,
)
from quotevane.llm.toxicity import ClassifierChain, fit_chain
from quotevane.llm.vectors import quantise
from quotevane.llm.warc_reader import page_inventory, read_warc
from quotevane.llm.warc_writer import write_warc
from quotevane.runtime import new_work_dir
from quotevane.sources.manifests import list_files, compute_table_fingerprint

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
BASE_LICENCE_NAMES = (
    "GNU General Public License",
    "Apache License",
    "CC BY",
    "MIT License",
)


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence labels and where it mentions the four base licences."""
    scanned = scan_licences(read_table(spark, data_dir, "documents"))
    base_mentions = F.filter(
        "mentions", lambda mention: mention["name"].isin(*BASE_LICENCE_NAMES)
    )
    return scanned.withColumn("base", base_mentions).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
        F.size("notices").cast("long").alias("n_notices"),
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back, and return positions and checksums."""
    folder = folder or new_work_dir(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    write_token_files(
        documents, folder, default_tokenizer_path(), SequenceFormat(end_id=2)
    )
    return read_token_files(spark, folder).select(
        "doc_id",
        "start",
        F.expr("length(token_ids) DIV 4").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render and mask each conversation once per participant."""
    return render_perspectives(read_table(spark, data_dir, "conversations"))


def packed_pieces(
    spark: SparkSession, data_dir: str, exact_routing: bool = False
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the pieces with checksums."""
    documents = read_table(spark, data_dir, "documents")
    config = PackingConfig(exact_routing=exact_routing)
    return list_pieces(pack_by_retrieval(documents, default_tokenizer_path(), config))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and whether it meets ``MIN_QUALITY``."""
    documents = drop_null_ids(read_table(spark, data_dir, "documents"))
    score = train_quality_model(documents, data_dir).score()
    scored = documents.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to the benchmark items they contain, verbatim or with minor edits."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(documents, read_table(spark, data_dir, "benchmark"))


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files and read back each page's record type, size and digest."""
    folder = folder or new_work_dir(spark, "archives")
    return page_inventory(
        read_warc(write_warc(read_table(spark, data_dir, "pages"), folder))
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_step: int = 50
) -> DataFrame:
    """Find the top five neighbours by integer inner product for ids divisible by ``query_step``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), 256).alias("embedding")
    )
    return top_k(vectors.filter(F.col("vec_id") % query_step == 0), vectors)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and subcategory scores."""
    documents = drop_null_ids(read_table(spark, data_dir, "documents"))
    probabilities = train_toxicity_chain(documents, data_dir).probabilities()
    return documents.select("doc_id", probabilities.alias("p")).select(
        "doc_id",
        (F.col("p.toxic") >= MIN_TOXICITY).alias("toxic"),
        F.col("p.toxic").alias("score"),
        F.col("p.insult").alias("insult_score"),
        F.col("p.degradation").alias("degradation_score"),
        held_out().alias("held_out"),
    )


def exact_copies(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is retained.

    The index in ``folder`` also counts documents from other tables previously checked against it.
    """
    documents = read_table(spark, data_dir, "documents")
    index = TextIndex(spark, folder or new_work_dir(spark, "text-index"))
    index.insert(documents, label=table_fingerprint(spark, data_dir, "documents"))
    return index.verdicts(documents)


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_step: int = 100
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets for ids divisible by ``anchor_step``."""
    embeddings = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    vectors = embeddings.withColumn("embedding", quantise(F.col("embedding"), 256))
    return mine_hard_negatives(
        vectors.filter(F.col("vec_id") % anchor_step == 0), vectors
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the documents to the more frequent spelling it may be a variant of."""
    documents = read_table(spark, data_dir, "documents")
    return group_spellings(
        extract_words(documents, min_length=SpellingConfig.min_length)
    )


def table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint that changes whenever a table file is added, removed or replaced."""
    return compute_table_fingerprint(list_files(spark, f"{data_dir}/{name}.parquet"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer_path() -> str:
    """Return the path to the byte-level BPE vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifiers."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality classifier, excluding the holdout set."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return fit_quality_model(documents, labels.filter(~held_out()))


def train_toxicity_chain(documents: DataFrame, data_dir: str) -> ClassifierChain:
    """Fit the toxicity classifier chain, excluding the holdout set."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return fit_chain(documents, labels.filter(~held_out()))


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token ids' CRC-32."""
    return with_checksums(explode_pieces(sequences))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace each document piece's token ids with their CRC-32 checksum."""
    crc = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )
