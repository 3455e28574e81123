"""Pipeline from raw documents to packed training sequences, built on `subledger.llm` operators.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Every stage
except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm.decontamination import drop_contaminated
from subledger.llm.jobs import read
from subledger.llm.packing import tokenize_into_pieces, pack_pieces
from subledger.llm.pii import redact, train_tagger
from subledger.llm.pii_examples import build_weakly_labelled_examples
from subledger.llm.quality import filter_by_quality, train_quality_model
from subledger.llm.simhash import drop_near_duplicates
from subledger.session import resolve_warehouse_folder
from subledger.sources.stored import StoredTable


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in `sf_dir`."""
    model = train_quality_model(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )
    return filter_by_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop whole documents that overlap the benchmark, as their other text may leak answers."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. Null texts stay null."""
    redacted = redact(docs, train_tagger(build_weakly_labelled_examples(docs)))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece's token ids and its position in a training sequence."""
    return pack_pieces(
        tokenize_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output as Parquet to `folder`.

    `folder` defaults to a new directory under the shared folder. To resume an interrupted run on
    the same documents, pass its folder; completed stages are skipped.
    """
    docs = read(spark, sf_dir, "documents")
    folder = resolve_warehouse_folder(spark, folder)
    for name, stage in STAGES:
        stage_table = StoredTable(spark, f"{folder}/{name}")
        if not stage_table.exists():
            stage_table.replace(stage(spark, docs, sf_dir))
        docs = spark.read.schema(stage_table.schema()).parquet(*stage_table.locations())
    return docs
