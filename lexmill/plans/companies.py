"""Company news analysis. Articles are deduplicated per feed, keeping the latest fetch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.numeric import balance, round_score
from lexmill.functions.text import has_digit
from lexmill.operators.frequency import distinctive_terms, add_group_share, tf_idf
from lexmill.operators.pairs import cosine_similarity
from lexmill.operators.ranking import top_k_overall, top_k_per_group
from lexmill.operators.reshape import PAGE_ROWS, unnest
from lexmill.operators.sentiment import count_labels, match_lexicon
from lexmill.operators.tokens import count_by, count_words, tokenize, exclude_words
from lexmill.sources.corpus import Corpus, Folder
from lexmill.sources.news import nest_corpora
from lexmill.sources.workspace import new_folder, write_table

FINANCIAL_LABELS = (
    "positive",
    "negative",
    "uncertainty",
    "litigious",
    "constraining",
    "superfluous",
)
DISTINCTIVE_WORDS = 8
CONTRIBUTING_WORDS = 12
FINANCIAL_WORDS = 5


def company_corpora(
    spark: SparkSession,
    folder: Folder,
    *,
    page_rows: int = PAGE_ROWS,
    output: str | None = None,
) -> DataFrame:
    """Write articles nested by stock symbol to ``corpora`` and return the flattened table.

    The stored table is keyed by ``symbol`` and a zero-based ``page``, with ``page_rows`` articles
    per page. A symbol with no articles keeps one row, with ``page`` and ``pos`` set to 0.
    """
    corpus = Corpus(spark, folder)
    nested = nest_corpora(
        corpus.table("company_articles"), corpus.table("companies"), page_rows
    )
    stored = write_table(nested, f"{output or new_folder(spark, 'companies')}/corpora")
    flattened = unnest(stored, "corpus").fillna({"pos": 0})
    return flattened.select(
        "symbol", "pos", "company", "article_id", "published_at", "heading", "text"
    )


def company_article_tokens(spark: SparkSession, folder: Folder) -> DataFrame:
    """Tokenize articles into one row per word, keeping company, publication time and heading."""
    tokens = tokenize(Corpus(spark, folder).articles(), position="pos")
    key_cols = ["symbol", "article_id", "pos"]
    return tokens.select(*key_cols, "company", "published_at", "heading", "word")


@dataclass(frozen=True)
class NewsWords:
    """Analyses based on news word ``counts``, aggregated overall or by ``company``."""

    corpus: Corpus
    counts: DataFrame

    @classmethod
    def count(cls, corpus: Corpus, by: Sequence[str] = ("company",)) -> "NewsWords":
        """Count words in the latest version of each article."""
        return cls(corpus, count_words(corpus.articles(), by))

    def scores(self) -> DataFrame:
        """Compute tf-idf per company, excluding words that contain digits."""
        return tf_idf(self.counts.filter(~has_digit("word")), ["company"])

    def distinctive(self, k: int = DISTINCTIVE_WORDS) -> DataFrame:
        """Return each company's top words by tf-idf, removing stop words after scoring."""
        filtered_scores = exclude_words(self.scores(), self.corpus.stop_words())
        return distinctive_terms(filtered_scores, ["company"], k)

    def contributions(self, k: int = CONTRIBUTING_WORDS) -> DataFrame:
        """Return the top content words by absolute contribution (count times sentiment score)."""
        content_counts = exclude_words(self.counts, self.corpus.stop_words())
        matches_by_word = match_lexicon(content_counts, self.corpus.scores()).groupBy(
            "word"
        )
        word_contributions = matches_by_word.agg(
            F.sum(F.col("n") * F.col("score")).alias("contribution")
        )
        return top_k_overall(word_contributions, F.abs("contribution"), k)

    def financial(self, k: int = FINANCIAL_WORDS) -> DataFrame:
        """Return the most frequent words for each financial sentiment label."""
        totals = count_by(self.counts, ["word"], "n")
        matched = match_lexicon(totals, self.corpus.labels("financial"))
        return top_k_per_group(matched, F.col("n"), k, ["sentiment"]).select(
            "sentiment", "word", "n"
        )


def company_distinctive_words(
    spark: SparkSession, folder: Folder, *, k: int = DISTINCTIVE_WORDS
) -> DataFrame:
    """Return each company's top words by tf-idf, removing stop words after scoring."""
    return NewsWords.count(Corpus(spark, folder)).distinctive(k)


def similar_companies(spark: SparkSession, folder: Folder, *, k: int = 5) -> DataFrame:
    """Return each company's nearest neighbours by cosine similarity of news tf-idf vectors."""
    scores = NewsWords.count(Corpus(spark, folder)).scores()
    pairs = cosine_similarity(scores, "company", "word", "tf_idf")
    top_pairs = top_k_per_group(pairs, round_score(F.col("similarity")), k, ["item1"])
    return top_pairs.drop("rank").withColumnsRenamed(
        {"item1": "company", "item2": "other"}
    )


def company_score_contributions(
    spark: SparkSession, folder: Folder, *, k: int = CONTRIBUTING_WORDS
) -> DataFrame:
    """Return the content words that contribute most to the sentiment score of company news."""
    return NewsWords.count(Corpus(spark, folder), by=()).contributions(k)


def financial_top_words(
    spark: SparkSession, folder: Folder, *, k: int = FINANCIAL_WORDS
) -> DataFrame:
    """Return the most frequent words in company news for each financial sentiment label."""
    return NewsWords.count(Corpus(spark, folder), by=()).financial(k)


def _count_financial_labels(corpus: Corpus) -> DataFrame:
    tokens = tokenize(corpus.articles())
    return count_labels(
        tokens, corpus.labels("financial"), ["company"], FINANCIAL_LABELS
    )


def company_positivity(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count financial sentiment labels per company and add a positivity score from -1 to 1."""
    label_counts = _count_financial_labels(Corpus(spark, folder))
    return label_counts.withColumn(
        "score", balance(F.col("positive"), F.col("negative"))
    )


def company_sentiment_shares(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return financial label counts and shares per company in long format, including zeros."""
    label_counts = _count_financial_labels(Corpus(spark, folder))
    unpivoted = label_counts.unpivot(
        "company", list(FINANCIAL_LABELS), "sentiment", "n"
    )
    return add_group_share(unpivoted, ["company"], "share").drop("total")
