"""Pipeline that filters, deduplicates, decontaminates and packs documents into training batches.

Each stage takes the Spark session, the previous stage's output, and the input directory containing
the labels and the benchmark. All but the last stage are filters that return input rows unchanged,
preserving any extra columns regardless of name. Every stage processes texts of any length without
truncation and returns an empty result for empty input.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.llm.decontamination import drop_contaminated
from lexmill.llm.jaccard_join import drop_near_duplicates
from lexmill.llm.jobs import fit_toxicity_model, read_input_table
from lexmill.llm.packing import pack_documents
from lexmill.llm.quality import drop_low_quality
from lexmill.llm.tokenizer import Tokenizer
from lexmill.operators.distribution import spread
from lexmill.sources.workspace import new_folder, scratch, write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts."""
    return drop_low_quality(spread(docs, "doc_id"))


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the input labels; texts with no words are kept."""
    return fit_toxicity_model(spark, sf_dir).drop_toxic(spread(docs, "doc_id"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping a single row with the lowest id per cluster."""
    return drop_near_duplicates(spread(docs, "doc_id"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark n-gram; texts with no words are kept."""
    return drop_contaminated(
        spread(docs, "doc_id"), read_input_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each text chunk a batch, slot and padded token ids; empty text is one end token."""
    return pack_documents(spread(docs, "doc_id"), Tokenizer.load())


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the input documents, materializing each result as Parquet.

    Writes ``batches`` and ``dropped`` to the output directory and returns ``batches``. ``dropped``
    records each removed ``doc_id``, the ``stage`` that removed it and the number of ``rows``.
    """
    output = output or new_folder(spark, "pipeline")
    docs = read_input_table(spark, sf_dir, "documents")
    dropped_dfs = []
    *filters, (_, final_stage) = STAGES
    with scratch(spark, "pipeline") as store:
        for name, stage in filters:
            input_df, docs = docs, store(stage(spark, docs, sf_dir))
            dropped = (
                input_df.select("doc_id")
                .exceptAll(docs.select("doc_id"))
                .groupBy("doc_id")
            )
            dropped_dfs.append(
                dropped.agg(F.lit(name).alias("stage"), F.count("*").alias("rows"))
            )
        reduce(DataFrame.union, dropped_dfs).write.parquet(f"{output}/dropped")
        return write_table(final_stage(spark, docs, sf_dir), f"{output}/batches")
