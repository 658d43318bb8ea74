"""Ranked lexical search using integer BM25 on an inverted index stratified by document length.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Given N
documents with L terms in total, one with n terms has the length norm m = 100 - b + b * n * N div L.
A term with document frequency df has the IDF weight w = floor(1000 * ln((2N + 2) / (2df + 1))), and
adds w * (10^9 * tf div (1000 * tf + s * m)) to the score of a document that contains it tf times.

That impact depends on a document only through m and tf. The index therefore groups documents by m
and their postings by tf, so a search computes one impact per run of postings, not one per posting.
"""

import math
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from lexmill.functions.conditions import MAX_PREDICATES, any_of
from lexmill.llm.columns import as_text, copied, floor_divide
from lexmill.llm.strata import MEMBERSHIP_TERM, invert, search_shard
from lexmill.llm.tasks import map_cogroups, map_groups, text_udf
from lexmill.llm.words import PUNCTUATION_TABLE, Words
from lexmill.operators.distribution import join_summary, broadcast_if_small
from lexmill.sources.workspace import new_folder, scratch, staged

TOP_K = 10
# BM25 parameters: b in hundredths, and k1 (s in the formula above) in tenths.
LENGTH_WEIGHT = 90
SATURATION = 8

# Approximate sizes, in terms, of a stratum partition, of the shard that one task searches, and of
# a block of queries sent to each shard.
TERMS_PER_PARTITION = 2**19
TERMS_PER_SHARD = 2**21
BLOCK_TERMS = 2**20

POSTINGS_SCHEMA = "term string, m bigint, part bigint, tf bigint, members array<int>"


@dataclass(frozen=True)
class StratifiedIndex:
    """A persisted inverted index of ``documents`` documents containing ``terms`` terms in total.

    ``runs`` holds the posting runs and membership rows described in ``strata``. Each file is sorted
    by term.
    """

    runs: DataFrame
    documents: int
    terms: int

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        output: str | None = None,
        length_weight: int = LENGTH_WEIGHT,
        part_terms: int = TERMS_PER_PARTITION,
    ) -> "StratifiedIndex":
        """Index the full texts in one shuffle and write the ``runs`` and ``totals`` tables.

        Texts that are null, empty or have no terms are skipped. Every other row is a document,
        including duplicates and rows with null keys. Each text is inverted by a single task,
        regardless of length. No other column is read, whatever its name. Empty input produces an
        index that matches nothing.
        """
        if not 0 <= length_weight <= 100:
            raise ValueError("the length weight is a percentage")
        spark = documents.sparkSession
        output = output or new_folder(spark, "search-index")
        count_terms_udf = text_udf(
            lambda batch: pa.array(_split(batch).counts), pa.int64()
        )
        texts = documents.select(F.col(key).alias("key"), as_text(text).alias("text"))
        # Mark the UDF nondeterministic so that Spark does not evaluate it again for the filter.
        nonempty_df = texts.withColumn(
            "n", count_terms_udf.asNondeterministic()("text")
        ).filter("n > 0")

        with scratch(spark, "strata") as materialize:
            aggregations = {"documents": F.count("*"), "terms": F.sum("n")}
            length_stats = materialize(
                nonempty_df.groupBy("n")
                .agg(*aggregations.values())
                .toDF("n", *aggregations)
            )
            totals = length_stats.agg(
                *[F.zeroifnull(F.sum(name)).alias(name) for name in aggregations]
            )
            norm = _length_norm(F.col("n"), *totals.first(), length_weight).alias("m")
            partition_counts = length_stats.groupBy(norm).agg(
                F.ceil(F.sum("terms") / part_terms).alias("parts")
            )
            large_strata = broadcast_if_small(
                materialize(partition_counts.filter("parts > 1"))
            )

            partition_id = F.pmod(
                F.xxhash64("key", "text"), F.coalesce("parts", F.lit(1))
            ).alias("part")
            partitioned_df = join_summary(
                nonempty_df.select("*", norm), large_strata, ["m"]
            ).select("m", partition_id, "key", "text")
            keys_type = ArrayType(texts.schema["key"].dataType)
            schema = to_arrow_schema(
                StructType.fromDDL(POSTINGS_SCHEMA).add("keys", keys_type)
            )
            postings = map_groups(
                partitioned_df, ["m", "part"], "key", partial(invert, schema), schema
            )
            postings.sortWithinPartitions("term", "m", "part").write.parquet(
                f"{output}/runs"
            )
            totals.write.parquet(f"{output}/totals")
        return cls.open(spark, output)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StratifiedIndex":
        """Open an index written by a completed ``build``."""
        totals = spark.read.parquet(f"{path}/totals").first()
        return cls(spark.read.parquet(f"{path}/runs"), *totals)

    def search(
        self,
        queries: DataFrame,
        key: str = "item_id",
        text: str = "text",
        k: int = TOP_K,
        saturation: int = SATURATION,
        block_terms: int = BLOCK_TERMS,
    ) -> DataFrame:
        """Return each query's top ``k`` documents as ``query_id``, ``rank``, ``doc_id`` and ``score``.

        The result is exact. Query terms are deduplicated, only positive scores are returned, and
        ties are broken by ascending key, nulls last. Queries that are null, empty or have no terms
        return no rows, as does empty input. Every row is a separate query of any length, including
        duplicates and rows with null keys. No other column is read. Queries stay distributed.
        """
        if k < 1 or saturation < 0:
            raise ValueError(
                "expected at least one result and a saturation of 0 or more"
            )
        spark = queries.sparkSession
        tokenize_udf = text_udf(_tokenize_texts, pa.list_(pa.string()))
        tokenized_df = queries.select(
            F.col(key).alias("query_id"),
            F.array_distinct(tokenize_udf(as_text(text))).alias("terms"),
            F.monotonically_increasing_id().alias("query"),
        )
        with scratch(spark, "search") as materialize:
            tokenized_df = materialize(tokenized_df)
            num_query_terms = tokenized_df.agg(
                F.zeroifnull(F.sum(F.size("terms")))
            ).first()[0]
            num_blocks = max(math.ceil(num_query_terms / block_terms), 1)
            # Each shard emits its local top k, and prunes more effectively the more strata it has.
            num_cores = spark.sparkContext.defaultParallelism
            num_shards = max(
                math.ceil(self.terms / TERMS_PER_SHARD),
                math.ceil(num_cores / num_blocks),
            )
            block_id = F.pmod(F.xxhash64("query"), num_blocks).alias("block")
            query_terms = tokenized_df.select(
                "query", block_id, F.explode("terms").alias("term")
            )

            lookup_terms = materialize(
                query_terms.select("term").union(
                    spark.range(1).select(F.lit(MEMBERSHIP_TERM))
                )
            )
            postings = materialize(self.runs_of(lookup_terms))
            weights = materialize(
                self._weights(postings.filter(F.col("term") != MEMBERSHIP_TERM))
            )
            matched_terms = materialize(query_terms.join(weights, "term"))
            term_ids = F.sort_array(F.collect_list("term_id")).alias("term_ids")
            requests = copied(
                matched_terms.groupBy("block", "query").agg(term_ids),
                "shard",
                num_shards,
            )
            terms_by_block = materialize(matched_terms.drop("query").distinct())
            block_postings = _postings_for_query_blocks(
                postings, terms_by_block, num_blocks, num_shards, saturation
            )

            doc_id_type = self.runs.schema["keys"].dataType.elementType
            schema = StructType.fromDDL("query bigint, score bigint").add(
                "doc_id", doc_id_type
            )
            group_keys = ["block", "shard"]
            candidates = map_cogroups(
                requests, block_postings, group_keys, partial(search_shard, k), schema
            )

            rank_window = Window.partitionBy("query").orderBy(
                F.desc("score"), F.asc_nulls_last("doc_id")
            )
            top_k_df = candidates.withColumn(
                "rank", F.row_number().over(rank_window)
            ).filter(F.col("rank") <= k)
            results = top_k_df.join(tokenized_df, "query").select(
                "query_id", "rank", "doc_id", "score"
            )
            return staged(results, "search-results")

    def runs_of(self, terms: DataFrame) -> DataFrame:
        """Return the posting runs for the ``term`` column of a materialized table.

        A small set of terms is pushed down as a filter, so Parquet skips the pages of other terms.
        """
        term_values = [term for (term,) in terms.distinct().take(MAX_PREDICATES + 1)]
        if len(term_values) <= MAX_PREDICATES:
            return self.runs.filter(
                any_of([F.col("term") == term for term in term_values])
            )
        return self.runs.join(broadcast_if_small(terms), "term", "left_semi")

    def _weights(self, postings: DataFrame) -> DataFrame:
        doc_freq = F.sum(F.size("members"))
        idf = F.floor(1000 * F.ln((2.0 * self.documents + 2) / (2 * doc_freq + 1)))
        weights = postings.groupBy("term").agg(idf.alias("weight"))
        return weights.withColumn("term_id", F.monotonically_increasing_id())


def _split(texts: pa.Array) -> Words:
    return Words.split(texts, PUNCTUATION_TABLE)


def _tokenize_texts(texts: pa.Array) -> pa.Array:
    words = _split(texts)
    return pa.ListArray.from_arrays(words.edges, words.strings().cast(pa.string()))


def _length_norm(
    length: Column, num_documents: int, total_terms: int, length_weight: int
) -> Column:
    # The product can overflow 64 bits in a large corpus, though the quotient cannot.
    product = length.cast("decimal(38, 0)") * (length_weight * num_documents)
    return 100 - length_weight + floor_divide(product, max(total_terms, 1))


def _postings_for_query_blocks(
    postings: DataFrame,
    terms: DataFrame,
    num_blocks: int,
    num_shards: int,
    saturation: int,
) -> DataFrame:
    """Return, per query block, its terms' postings with their ``impact``, plus all membership rows."""
    tf = F.col("tf")
    impact = F.col("weight") * floor_divide(
        10**9 * tf, 1000 * tf + saturation * F.col("m")
    )
    scored_postings = postings.join(broadcast_if_small(terms), "term").withColumn(
        "impact", impact
    )
    membership_df = copied(
        postings.filter(F.col("term") == MEMBERSHIP_TERM), "block", num_blocks
    )
    return (
        scored_postings.unionByName(membership_df, allowMissingColumns=True)
        .withColumn("shard", F.pmod(F.xxhash64("m", "part"), num_shards))
        .drop("term", "tf", "weight")
    )
