"""Test jobs against reference SQL and labels, and that the pipeline drops only injected bad rows."""

import hashlib
import math
import os
import zlib
from collections import defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from lexmill.llm import jobs, jobs_sql, pieces
from lexmill.llm.packing import token_type
from tests.llm.texts import EDGE_CASE_TEXTS, random_text, mutate_text
from tests.support import arrow_table, assert_same_table, bag

TABLES = ("documents", "benchmark", "labels", "pages", "conversations", "embeddings")


@pytest.fixture(scope="module")
def folder(sample_folder, tmp_path_factory):
    """Copy the sample tables, adding synthetic edge-case rows, chat turns and duplicate pages."""
    target_dir = tmp_path_factory.mktemp("tables")
    extra_rows = {
        "documents": [
            {"doc_id": -n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS, 1)
        ],
        "benchmark": [{"item_id": -1, "text": "One."}, {"item_id": -2}],
        "pages": [
            {"page_id": -n, "url": html and "x://A.ORG/fr/", "html": html}
            for n, html in enumerate([None, *["é" * 499] * 2, *["é" * 500] * 3], 1)
        ],
        "conversations": [
            {
                "conv_id": -1,
                "turn": n,
                "role": ["user", "assistant"][n % 2],
                "text": text,
            }
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "embeddings": [
            {"vec_id": -50 * n, "embedding": [0.1] * 63 + [last], "label": 1}
            for n, last in enumerate([None, math.nan, -math.inf, 0.0, 0.0], 1)
        ],
    }
    for name in TABLES:
        sample_table = pq.read_table(Path(sample_folder, f"{name}.parquet"))
        extra_table = pa.Table.from_pylist(
            extra_rows.get(name, []), sample_table.schema
        )
        pq.write_table(
            pa.concat_tables([sample_table, extra_table]),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def stated(sql, folder, **results):
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda s: zlib.crc32(s.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        for name, result in results.items():
            conn.register(name, result)
        return conn.sql(sql).to_arrow_table()


def query_metrics(sql, folder, result):
    return tuple(stated(sql, folder, result=result).to_pylist()[0].values())


def checked(job, sql, spark, folder):
    result = job(spark, folder).toArrow()
    expected = stated(sql, folder)
    assert_same_table(result.select(range(expected.num_columns)), expected)
    return result


def test_contamination(spark, folder):
    result = checked(
        jobs.benchmark_contamination, jobs_sql.BENCHMARK_CONTAMINATION, spark, folder
    )
    assert set(result["contaminated"].to_pylist()) == {False, True}


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, folder):
    result = checked(
        jobs.language_model_scores, jobs_sql.WORD_COUNT_SCORES, spark, folder
    )
    gain_sql = (
        "SELECT sum(score - base_score) / sum(n_tokens) FROM result WHERE held_out"
    )
    assert query_metrics(gain_sql, folder, result)[0] > 0.2


def test_quality_verdicts_agree_with_labels(spark, folder):
    result = checked(jobs.quality_verdicts, jobs_sql.QUALITY_METRICS, spark, folder)
    sql = """SELECT avg((kept = (quality = 1))::INT), bool_or(kept AND base_failed)
             FROM result LEFT JOIN labels USING (doc_id)"""
    accuracy, any_base_failure_kept = query_metrics(sql, folder, result)
    assert accuracy > 0.95 and not any_base_failure_kept
    n_too_short = sum(n_words < 10 for n_words in result["n_words"].to_pylist())
    ablations_df = jobs.quality_rule_ablations(spark, folder).filter(
        "rule = 'too_short'"
    )
    assert bag(ablations_df, "policy", "failed").keys() == {
        ("v1", n_too_short),
        ("v2", n_too_short),
    }


def test_similar_document_counts_match_exact_join(spark, folder):
    result_df = jobs.similar_documents(spark, folder).select("doc_id", "n_links")
    assert_same_table(result_df.toArrow(), stated(jobs_sql.SHINGLE_LINKS, folder))


def test_url_verdicts(spark, folder):
    for row in checked(
        jobs.url_verdicts, jobs_sql.SITE_RULE_MATCHES, spark, folder
    ).to_pylist():
        blocked_words = set(row["host"].replace("-", ".").split(".")) & set(
            jobs.BLOCKED_HOST_WORDS
        )
        assert row["verdict"] == jobs.SITE_RULES.get(
            row["rule"], "block" if blocked_words else "allow"
        )


def test_site_rules_take_precedence_over_url_rules_table(spark, folder, tmp_path):
    rules = arrow_table(
        "priority int, verdict string, pattern string", [(99, "block", "*")]
    )
    pq.write_table(rules, tmp_path / "rules.parquet")
    result_df = jobs.url_verdicts(spark, folder, rules=str(tmp_path / "rules.parquet"))
    assert set(bag(result_df, "rule", "verdict")) == {
        *jobs.SITE_RULES.items(),
        (None, "block"),
    }


def test_batches_preserve_all_tokens_within_budget(spark, folder, tokenizer):
    rows = jobs.length_bucket_batches(spark, folder).collect()
    tokens_by_doc = defaultdict(list)
    batch_sizes = defaultdict(int)
    for row in sorted(rows):
        ids = np.frombuffer(row.input_ids, token_type(tokenizer))
        tokens_by_doc[row.doc_id] += ids[: row.n_tokens].tolist()
        batch_sizes[row.batch, len(ids)] += len(ids)
    texts = stated(
        "SELECT doc_id, coalesce(text, '') AS text FROM documents", folder
    ).to_pylist()
    assert tokens_by_doc == {
        t["doc_id"]: [*tokenizer.encode(t["text"]), tokenizer.size] for t in texts
    }
    assert max(batch_sizes.values()) <= 32_768 and len(batch_sizes) == len(
        {row.batch for row in rows}
    )


def test_archives(spark, folder):
    result = checked(jobs.archive_pages, jobs_sql.ARCHIVE_RECORDS, spark, folder)
    assert result["record_type"].to_pylist().count("revisit") == 2


def test_hard_negatives(spark, folder):
    result = checked(
        jobs.hard_negative_triples, jobs_sql.HARD_NEGATIVE_TRIPLES, spark, folder
    )
    assert {n for n in result["anchor_id"].to_pylist() if n < 0} == {-200, -250}


def test_search_results_match_sql_with_new_and_persisted_index(spark, folder, tmp_path):
    expected = stated(jobs_sql.BENCHMARK_SEARCH_RESULTS, folder)
    for option in ("output", "index"):
        result_df = jobs.benchmark_search_results(
            spark, folder, **{option: str(tmp_path)}
        )
        assert_same_table(result_df.toArrow(), expected)


def test_piece_digests_match_sentencepiece(spark, folder):
    processor = SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_FILE))
    )
    expected = set()
    for row in stated("FROM documents", folder).to_pylist():
        ids = processor.encode(row["text"] or "")
        texts = (",".join(map(str, ids)), processor.decode(ids))
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        expected.add((row["doc_id"], len(ids), *digests))
    assert bag(jobs.piece_round_trips(spark, folder)) == dict.fromkeys(expected, 1)


def test_conversations_round_trip_through_chat_trees(spark, folder):
    def run_audit(session, input_dir):
        return jobs.audit_chat_trees(
            jobs.read_input_table(session, input_dir, "conversations")
        )

    checked(run_audit, jobs_sql.CONVERSATION_DIGESTS, spark, folder)


def test_recount_tokens_matches_encoding_edited_texts(spark, folder, tokenizer):
    documents_df = jobs.read_input_table(spark, folder, "documents")
    edit_exprs = [
        "0 AS sequence",
        "7 AS start",
        "5 AS removed",
        "' new words' AS inserted",
    ]
    edits_df = documents_df.filter("doc_id % 2 = 0").selectExpr("doc_id", *edit_exprs)
    expected = set()
    for doc_id, text in documents_df.select("doc_id", "text").fillna("").collect():
        edited = text if doc_id % 2 else f"{text[:7]} new words{text[12:]}"
        expected.add(
            (doc_id, *[len(tokenizer.encode(version)) for version in (text, edited)])
        )
    result_df = jobs.recount_tokens(documents_df, edits_df)
    assert bag(result_df, "doc_id", "n_tokens", "edited_tokens") == dict.fromkeys(
        expected, 1
    )


def test_toxicity_on_held_out_labels(spark, folder):
    sql = """SELECT avg(predicted) FILTER (toxic = 1), avg(predicted) FILTER (toxic = 0),
                    bool_and(crc32(doc_id::VARCHAR) % 3 = 1)
             FROM result JOIN labels USING (doc_id) WHERE held_out"""
    result = jobs.toxicity_scores(spark, folder).toArrow()
    recall, false_positive_rate, in_expected_fold = query_metrics(sql, folder, result)
    assert recall > 0.7 and false_positive_rate < 0.03 and in_expected_fold


def write_input_tables(target_dir, texts, labels):
    colliding_cols = [
        "score",
        "row",
        "_key",
        "`a.b`",
        "kept",
        "n_hit",
        "input_ids",
        "batch",
        "stage",
    ]
    schema = (
        f"doc_id bigint, {' string, '.join(['text', 'lang', *colliding_cols])} string"
    )
    rows = [(doc_id, text, None, *colliding_cols) for doc_id, text in texts]
    tables = {
        "documents": arrow_table(schema, rows),
        "labels": arrow_table("doc_id bigint, toxic int", labels),
        "benchmark": arrow_table(
            "item_id bigint, text string", [(1, random_text(-1, 20, 99, "item"))]
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, target_dir / f"{name}.parquet")
    return str(target_dir)


def test_pipeline_packs_only_clean_documents(spark, tmp_path, tokenizer):
    clean = {
        n: random_text(n, 60_000 if n == 0 else 120, 900, "word") for n in range(120)
    }
    # "grumbler" is a synthetic placeholder for an insult.
    toxic = {
        n: f"{random_text(n, 60, 900, 'word')} grumbler grumbler"
        for n in range(200, 260)
    }
    expected_dropped = [
        *toxic.items(),
        (5, clean[5]),
        (300, clean[1]),
        (301, mutate_text(clean[2], 1, 1)),
        (None, clean[3]),
        (
            302,
            f"{random_text(302, 120, 900, 'word')} {random_text(-1, 10, 99, 'item')}",
        ),
        (303, clean[4].upper()),
        (304, None),
    ]
    labels = [(n, int(n in toxic)) for n in [*clean, *toxic]]
    folder = write_input_tables(tmp_path, [*clean.items(), *expected_dropped], labels)
    tokens_by_doc = defaultdict(list)
    for row in sorted(corpus_pipeline.run(spark, folder, f"{folder}/output").collect()):
        ids = np.frombuffer(row.input_ids, token_type(tokenizer)).tolist()
        assert ids[row.n_tokens :] == [2**16 - 1] * (row.padded_length - row.n_tokens)
        tokens_by_doc[row.doc_id] += ids[: row.n_tokens]
    assert {ids.pop() for ids in tokens_by_doc.values()} == {tokenizer.size}
    assert {
        doc_id: tokenizer.decode(ids) for doc_id, ids in tokens_by_doc.items()
    } == clean

    dropped_df = spark.read.parquet(f"{folder}/output/dropped")
    assert bag(dropped_df, "doc_id", "rows") == {
        (doc_id, 1): 1 for doc_id, _ in expected_dropped
    }
    stage_by_doc = dict(dropped_df.select("doc_id", "stage").collect())
    assert [stage_by_doc[n] for n in (304, 200, 5, 302)] == list(
        dict(corpus_pipeline.STAGES)
    )[:4]


def test_stages_handle_empty_input_and_preserve_schema(spark, tmp_path):
    folder = write_input_tables(tmp_path, [], [])
    documents_df = jobs.read_input_table(spark, folder, "documents")
    results = [
        stage(spark, documents_df, folder) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result.isEmpty() for result in results)
    assert all(result.dtypes == documents_df.dtypes for result in results[:-1])
