"""Spark SQL analyses that use the text functions in ``lexmill.functions.sql``."""

import re

from pyspark.sql import DataFrame, SparkSession

from lexmill.functions.sql import register_functions
from lexmill.sources.corpus import Corpus, Folder
from lexmill.sources.tables import SCHEMAS
from lexmill.sources.workspace import staged

CONTENT_BIGRAMS = """
WITH texts AS (
    SELECT 'speeches' AS corpus, text FROM {speeches}
    UNION ALL
    SELECT 'newswire', text FROM {newswire}
),
bigrams AS (
    SELECT corpus, words[0] AS word1, words[1] AS word2 FROM texts, LATERAL ngram_rows(text, 2)
)
SELECT corpus, word1, word2, count(*) AS n
FROM bigrams
ANTI JOIN {stop_words} AS opening ON opening.word = word1
ANTI JOIN {stop_words} AS closing ON closing.word = word2
GROUP BY ALL
"""

MUTUAL_INFORMATION = """
WITH openers AS (SELECT corpus, word1, sum(n) AS a FROM {bigrams} GROUP BY ALL),
closers AS (SELECT corpus, word2, sum(n) AS b FROM {bigrams} GROUP BY ALL),
corpora AS (SELECT corpus, sum(n) AS total FROM {bigrams} GROUP BY ALL)
SELECT corpus, word1, word2, n, pmi(n, a, b, total) AS pmi
FROM {bigrams}
JOIN openers USING (corpus, word1)
JOIN closers USING (corpus, word2)
JOIN (SELECT /*+ BROADCAST(corpora) */ * FROM corpora) USING (corpus)
WHERE n >= :min_count
"""


def run_statement(spark: SparkSession, folder: Folder, *, sql: str) -> DataFrame:
    """Register the text functions and a temp view per referenced input table, then run ``sql``."""
    corpus = Corpus(spark, folder)
    register_functions(spark)
    for table_name in SCHEMAS.keys() & set(re.findall(r"\w+", sql.lower())):
        if corpus.has(table_name):
            corpus.table(table_name).createOrReplaceTempView(table_name)
    return spark.sql(sql)


def sql_collocations(
    spark: SparkSession, folder: Folder, *, min_count: int = 5
) -> DataFrame:
    """Score speech and newswire bigrams by pointwise mutual information (PMI).

    ``pmi`` is measured in bits and computed per corpus over all bigrams without stop words. Bigrams
    with fewer than ``min_count`` occurrences count toward the totals but are not returned.
    """
    corpus = Corpus(spark, folder)
    register_functions(spark)
    text_tables = {"speeches": corpus.speeches(), "newswire": corpus.stories()}
    counts = spark.sql(CONTENT_BIGRAMS, stop_words=corpus.stop_words(), **text_tables)
    bigrams = staged(counts, "bigram-counts")
    return spark.sql(MUTUAL_INFORMATION, {"min_count": min_count}, bigrams=bigrams)
