"""Jobs that run the training-data operators on an input folder of Parquet tables.

They read ``documents`` (doc_id, text), ``benchmark`` (item_id, text), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html), ``conversations`` (conv_id, turn, role, text) and ``embeddings``
(vec_id, embedding, label). Other columns are ignored. ``tokenizer`` is the path to a rank file and
falls back to the ``Tokenizer.load`` default.
"""

from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.llm import packing, quality, toxicity
from lexmill.llm.chat_trees import ChatForest
from lexmill.llm.chosen_path import ChosenPathConfig
from lexmill.llm.decontamination import WINDOW_WORDS, find_contamination
from lexmill.llm.hard_negatives import NEGATIVES, POSITIVES, mine_hard_negatives
from lexmill.llm.jaccard_join import jaccard_join
from lexmill.llm.language_model import ITERATIONS, STATES, LanguageModel
from lexmill.llm.lexical_search import TOP_K, StratifiedIndex
from lexmill.llm.pieces import PieceModel
from lexmill.llm.token_counts import apply_edits, index_tokens
from lexmill.llm.tokenizer import Tokenizer
from lexmill.llm.url_filter import apply_url_rules
from lexmill.llm.warc import read_archives, write_archives
from lexmill.operators.distribution import spread
from lexmill.sources.tables import table_path
from lexmill.sources.workspace import new_folder, staged, write_table

ANCHOR_INTERVAL = 50

# Per-site allow and block rules for the crawl. They take precedence over the general patterns.
SITE_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
SITE_PRIORITY = 2**31 - 1
# Hostname keywords that indicate gambling, adult content, online pharmacies, advertising and spam.
BLOCKED_HOST_WORDS = (
    "casino",
    "bets",
    "poker",
    "adult",
    "porn",
    "xxx",
    "pills",
    "ads",
    "spam",
)
# Non-content paths: login forms, shopping carts and downloads.
BLOCKED_PATHS = (
    "/wp-login.php",
    "/wp-admin/",
    "/login^",
    "/cart^",
    "/*.exe$",
    "/*.apk$",
)


def read_input_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with all of its columns."""
    return spark.read.parquet(table_path(folder, name))


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return spread(
        read_input_table(spark, folder, "documents").select("doc_id", "text"), "doc_id"
    )


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout fold. A null ``doc_id`` is never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def benchmark_contamination(
    spark: SparkSession, folder: str, *, window: int = WINDOW_WORDS
) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the matching items."""
    benchmark = read_input_table(spark, folder, "benchmark")
    return find_contamination(
        _read_texts(spark, folder), benchmark, window=window
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(
    spark: SparkSession,
    folder: str,
    *,
    states: int = STATES,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Train a hidden Markov language model on 80% of the documents, then score all of them."""
    texts = _read_texts(spark, folder).withColumn("held_out", _is_held_out(5))
    training = texts.filter(~F.col("held_out"))
    model = LanguageModel.fit(training, states=states, iterations=iterations)
    train_tokens = F.lit(model.chain.tokens).cast("bigint").alias("train_tokens")
    return model.score(texts).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def length_bucket_batches(
    spark: SparkSession, folder: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Pack tokenised documents into token-budget batches, length-bucketed to minimise padding."""
    return packing.pack_documents(_read_texts(spark, folder), Tokenizer.load(tokenizer))


def _materialize_quality_metrics(
    spark: SparkSession, folder: str, output: str | None
) -> DataFrame:
    path = f"{output or new_folder(spark, 'quality')}/ledger"
    return write_table(
        quality.compute_quality_metrics(_read_texts(spark, folder)), path
    )


def quality_verdicts(
    spark: SparkSession,
    folder: str,
    *,
    policy: str = quality.CURRENT_POLICY.version,
    output: str | None = None,
) -> DataFrame:
    """Write quality metrics to the ``ledger`` table and apply the base and selected policies."""
    evaluated = quality.apply_policy(
        _materialize_quality_metrics(spark, folder, output), quality.POLICIES[policy]
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = ~quality.BASE_POLICY.keeps(F.col("failed_bits"))
    verdict_cols = [
        base_failed.alias("base_failed"),
        "kept",
        "policy",
        "failed_bits",
        "failed_rules",
    ]
    return evaluated.select("doc_id", *metric_cols, *verdict_cols)


def quality_rule_ablations(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write quality metrics to ``ledger`` and report what each policy keeps without each rule."""
    metrics = _materialize_quality_metrics(spark, folder, output)
    ablations = [
        quality.ablate_rules(metrics, policy) for policy in quality.POLICIES.values()
    ]
    return reduce(DataFrame.union, ablations)


def recount_tokens(
    documents: DataFrame, edits: DataFrame, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token counts before and after ``edits``, and the re-encoding cost."""
    encoder = Tokenizer.load(tokenizer)
    indexed = index_tokens(
        spread(documents.select("doc_id", "text"), "doc_id"), encoder
    )
    edited = apply_edits(
        indexed.withColumn("before", F.col("n_tokens")), edits, encoder
    )
    count_cols = [
        F.col("before").alias("n_tokens"),
        F.col("n_tokens").alias("edited_tokens"),
    ]
    return edited.select("doc_id", *count_cols, "n_edits", "reencoded_chars")


def similar_documents(
    spark: SparkSession,
    folder: str,
    *,
    threshold: float = ChosenPathConfig.threshold,
    recall: float = ChosenPathConfig.recall,
) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join(
        _read_texts(spark, folder), search=ChosenPathConfig(threshold, recall)
    )


def audit_chat_trees(
    turns: DataFrame, tokenizer: str | None = None, output: str | None = None
) -> DataFrame:
    """Store conversations as prefix trees, then read back and summarise each conversation."""

    def format_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    forest = ChatForest.grow(turns, Tokenizer.load(tokenizer), output=output)
    return forest.conversations(
        F.array_size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", format_turn), ""), 256).alias(
            "turns_sha256"
        ),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "tree_id",
        "n_tokens",
        "shared_tokens",
    ).drop("path_id")


def _build_rule_table(
    spark: SparkSession, verdicts: Mapping[str, str], priority: int
) -> DataFrame:
    columns = {"pattern": list(verdicts), "verdict": list(verdicts.values())}
    return spark.createDataFrame(pa.table(columns)).withColumn(
        "priority", F.lit(priority)
    )


def url_verdicts(
    spark: SparkSession, folder: str, *, rules: str | None = None
) -> DataFrame:
    """Return an allow or block verdict for each page's URL, with the ``pattern`` that decided it.

    A site ``rule`` that matches the raw URL takes precedence. All other URLs are normalised and
    evaluated against both the site rules and the general rules. The general rules are built in,
    unless ``rules`` points to a Parquet table of ``pattern``, ``verdict`` and ``priority``.
    """
    site_rules = _build_rule_table(spark, SITE_RULES, SITE_PRIORITY)
    blocklist = dict.fromkeys(
        [*[f"*^{w}^*" for w in BLOCKED_HOST_WORDS], *BLOCKED_PATHS], "block"
    )
    general_rules = (
        spark.read.parquet(rules) if rules else _build_rule_table(spark, blocklist, 0)
    )
    pages = read_input_table(spark, folder, "pages").select("page_id", "url")
    matches = apply_url_rules(pages, site_rules, as_written=True)
    matches = staged(
        matches.withColumnsRenamed({"pattern": "rule", "verdict": "ruled"}), "urls"
    )
    evaluated = apply_url_rules(
        matches, site_rules.union(general_rules.select(site_rules.columns))
    )
    verdict = (
        F.when(F.isnull("rule"), F.col("verdict"))
        .otherwise(F.col("ruled"))
        .alias("verdict")
    )
    pattern = F.coalesce("rule", "pattern").alias("pattern")
    return evaluated.select("page_id", "host", "path", "rule", verdict, pattern)


def fit_toxicity_model(
    spark: SparkSession,
    folder: str,
    max_examples: int = toxicity.MAX_EXAMPLES,
    max_bytes: int = toxicity.MAX_EXAMPLE_BYTES,
) -> toxicity.ToxicityModel:
    """Train on at most ``max_examples`` and ``max_bytes`` per label, with a one-third holdout."""
    labels = read_input_table(spark, folder, "labels").filter(~_is_held_out(3))
    documents = read_input_table(spark, folder, "documents")
    limits = {"max_examples": max_examples, "max_bytes": max_bytes}
    return toxicity.ToxicityModel.train(
        toxicity.select_training_examples(documents, labels, **limits)
    )


def toxicity_scores(
    spark: SparkSession,
    folder: str,
    *,
    max_examples: int = toxicity.MAX_EXAMPLES,
    max_bytes: int = toxicity.MAX_EXAMPLE_BYTES,
) -> DataFrame:
    """Train the toxicity network on labelled documents, and score every document."""
    scored = fit_toxicity_model(spark, folder, max_examples, max_bytes).score(
        _read_texts(spark, folder)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    held_out = _is_held_out(3).alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", predicted, "n_windows", "worst_word"
    )


def archive_pages(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC files in ``output``, then read back their record metadata."""
    output = output or new_folder(spark, "archives")
    write_archives(spread(read_input_table(spark, folder, "pages"), "page_id"), output)
    records = read_archives(spark, output)
    headers = F.col("headers")
    return records.filter(F.col("record_type") != "warcinfo").select(
        headers["page-id"].cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        headers["refers-to-page-id"].cast("bigint").alias("refers_to"),
    )


def hard_negative_triples(
    spark: SparkSession,
    folder: str,
    *,
    anchor_every: int = ANCHOR_INTERVAL,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
) -> DataFrame:
    """Mine positives and hard negatives from all embeddings, using every n-th ID as an anchor."""
    is_anchor = F.col("vec_id") % anchor_every == 0
    embeddings = read_input_table(spark, folder, "embeddings")
    return mine_hard_negatives(
        embeddings, is_anchor, positives=positives, negatives=negatives
    )


def piece_round_trips(
    spark: SparkSession, folder: str, *, model: str | None = None
) -> DataFrame:
    """Encode and decode every document with a SentencePiece model, and hash both results."""
    round_trips = PieceModel.load(model).round_trip(_read_texts(spark, folder))
    return round_trips.select(
        "doc_id",
        F.array_size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_search_results(
    spark: SparkSession,
    folder: str,
    *,
    k: int = TOP_K,
    index: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Return the top ``k`` documents for each benchmark item, using the search index at ``index``.

    If no index is given, one is built in the output folder first.
    """
    if index:
        search_index = StratifiedIndex.open(spark, index)
    else:
        search_index = StratifiedIndex.build(_read_texts(spark, folder), output=output)
    results = search_index.search(read_input_table(spark, folder, "benchmark"), k=k)
    return results.withColumnRenamed("query_id", "item_id")
