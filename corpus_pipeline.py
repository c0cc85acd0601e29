"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. The first four filter documents and preserve the
schema; the last writes the sequences and their masks as token files. Each output is stored as
Parquet with a fingerprint of its inputs, so a rerun executes only the stages that did not complete
or whose inputs have changed.

All stages treat null text as empty, process long text without truncation and drop rows with a null
id. Extra columns pass through regardless of their names, and empty input produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from quotevane.llm import queries, task_files
from quotevane.llm.decontamination import drop_contaminated
from quotevane.llm.documents import drop_null_ids
from quotevane.llm.packing import write_packed_files
from quotevane.llm.simhash import drop_near_duplicates
from quotevane.llm.token_files import read_pieces
from quotevane.runtime import new_work_dir
from quotevane.sources.stored import StoredTable


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Documents scoring exactly the threshold are kept, and duplicate rows get the same result.
    If there are no labels, all documents are kept.
    """
    score = queries.train_quality_model(docs, sf_dir).score()
    return drop_null_ids(docs).filter(score >= queries.MIN_QUALITY)


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier chain flags as toxic.

    Documents scoring exactly the threshold are dropped, and duplicate rows get the same result.
    If there are no labels, all documents are kept.
    """
    probabilities = queries.train_toxicity_chain(docs, sf_dir).probabilities()
    return drop_null_ids(docs).filter(probabilities["toxic"] < queries.MIN_TOXICITY)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each SimHash near-duplicate cluster.

    All texts without words form one cluster, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item, verbatim or lightly edited.

    Empty texts are kept, and duplicate rows get the same result. If the benchmark is empty, all
    documents are kept.
    """
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write 1,024-token sequences to a new ``folder`` and return the pieces read back from it.

    Empty text becomes a single end token, duplicate rows are each packed, and ties are broken by
    the smaller id.
    """
    folder = folder or new_work_dir(spark, "sequences")
    write_packed_files(docs, folder, queries.default_tokenizer_path())
    return queries.with_checksums(read_pieces(spark, folder))


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]
# Tables that each stage reads in addition to its input documents.
_SIDE_TABLES = {
    "quality": ["labels"],
    "toxicity": ["labels"],
    "decontamination": ["benchmark"],
}


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply the stages to the ``documents`` in ``sf_dir``, storing each result in ``folder``."""
    folder = folder or new_work_dir(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    upstream_version = queries.table_fingerprint(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_table = StoredTable(spark, f"{folder}/{name}")
        side_fingerprints = (
            queries.table_fingerprint(spark, sf_dir, table)
            for table in _SIDE_TABLES.get(name, ())
        )
        fingerprint = " ".join([upstream_version, *side_fingerprints])
        if not stage_table.just_wrote(fingerprint):
            output_kwargs = (
                {"folder": f"{folder}/sequences/{uuid.uuid4().hex}"}
                if stage is pack
                else {}
            )
            stage_table.replace(
                stage(spark, docs, sf_dir, **output_kwargs),
                fingerprint,
                **output_kwargs,
            )
        docs = stage_table.read()
        upstream_version = f"{name}-{stage_table.latest().number}"
    return docs


def read_token_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest run's token file manifest, whose rows are the input to ``read_sequence``."""
    packing_commit = StoredTable(spark, f"{folder}/packing").latest()
    if packing_commit is None:
        raise FileNotFoundError(f"no run in {folder} has finished")
    return task_files.read_manifest(spark, packing_commit.notes["folder"])
