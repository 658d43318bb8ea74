"""Tests for file and table readers and the shared workspace. All file contents are synthetic."""

import gzip
from codecs import BOM_UTF8
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lexmill.plans import books, frequency, keywords, news, report, sentiment, streams
from lexmill.sources import workspace
from lexmill.sources.books import read_book_files
from lexmill.sources.corpus import Inputs
from lexmill.sources.filesystem import Location
from lexmill.sources.tables import InputError, check_tables, read_table
from lexmill.sources.word_lists import standard_stop_words
from tests.awkward import make_edge_case_tables, write_tables
from tests.support import bag, configured


def test_load_books_preserves_line_order_across_splits(spark, awkward_folder, tmp_path):
    long_book = [
        f"line {number % 50} é" if number % 7 else "" for number in range(3000)
    ]
    input_dir = tmp_path / "100% of 2024"
    (input_dir / "shelf 9").mkdir(parents=True)
    (input_dir / "book 6.txt").write_bytes("\n".join([*long_book, ""]).encode())
    (input_dir / "shelf 9" / "77 a+b.txt").write_bytes(
        "\ufeff\ufeffone\r\n \r\n\ufefflast".encode()
    )

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = books.load_books(
            spark, awkward_folder, files=str(input_dir), output=str(tmp_path)
        )

    expected = [
        (6, i, text, "Even", "Even, Author")
        for i, text in enumerate(long_book, start=1)
    ]
    short_book = enumerate(["\ufeffone", " ", "\ufefflast"], start=1)
    expected += [(77, i, text, None, None) for i, text in short_book]
    assert bag(lines_df) == Counter(expected)
    assert all("/book_lines.parquet/" in file for file in lines_df.inputFiles())


def test_book_jobs_run_on_loaded_files(spark, awkward_folder, tmp_path):
    input_dir = tmp_path / "files"
    loaded_dir = str(tmp_path / "loaded")
    input_dir.mkdir()
    (input_dir / "8.txt").write_text("The good\n" + "\n" * 78 + "bad, sad day\n")
    (input_dir / "9.txt").write_text("nothing\n")
    # The lexicon lists "good" twice, "bad" once and "sad" twice; "the" and "sad" are stop words.
    expected_arcs = {(8, 0, 2, 0, 2), (8, 1, 0, 3, -3)}

    books.load_books(spark, awkward_folder, files=str(input_dir), output=loaded_dir)
    assert (
        set(
            bag(
                sentiment.sentiment_arc(spark, Inputs(awkward_folder, books=loaded_dir))
            )
        )
        == expected_arcs
    )

    chunks_df = report.analyse_books(
        spark, awkward_folder, files=str(input_dir), output=str(tmp_path)
    )
    expected_chunks = {
        (8, 0, 79, 1, 2, 0, 2),
        (8, 1, 1, 2, 0, 3, -3),
        (9, 0, 1, 1, 0, 0, 0),
    }
    assert set(bag(chunks_df)) == expected_chunks
    assert set(bag(spark.read.parquet(f"{tmp_path}/sentiment_arc"))) == expected_arcs
    expected_counts = {(8, "good", 1), (8, "bad", 1), (8, "day", 1), (9, "nothing", 1)}
    assert set(bag(spark.read.parquet(f"{tmp_path}/word_counts"))) == expected_counts


@pytest.mark.parametrize("works", [[2, 6], "shelf = 'Voyages'"])
def test_works_filter_matches_prefiltered_corpus(
    spark, awkward_folder, tmp_path, works
):
    lines = [row for row in make_edge_case_tables()["book_lines"] if row[0] in (2, 6)]
    expected_df = keywords.book_tf_idf(
        spark, write_tables(tmp_path, {"book_lines": lines})
    )
    assert bag(keywords.book_tf_idf(spark, Inputs(awkward_folder, works))) == bag(
        expected_df
    )


@pytest.mark.parametrize("own_cost", [None, "4m"])
def test_small_files_share_partitions_unless_open_cost_is_set(
    spark, tmp_path, own_cost
):
    cores = spark.sparkContext.defaultParallelism
    conf_key = "spark.sql.files.openCostInBytes"
    book_ids = range(8 * cores)
    for book_id in book_ids:
        (tmp_path / f"{book_id}.txt").write_text("again\n\nagain" if book_id else "")

    overrides = {conf_key: own_cost} if own_cost else {}
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "8m", **overrides}):
        lines_df = read_book_files(spark, str(tmp_path))
        assert spark.conf.get(conf_key, None) == own_cost

    assert (lines_df.rdd.getNumPartitions() <= 3 * cores) == (own_cost is None)
    numbered_lines = list(enumerate(["again", "", "again"], start=1))
    assert bag(lines_df) == Counter(
        (book_id, *line) for book_id in book_ids[1:] for line in numbered_lines
    )


def test_small_file_line_numbering_avoids_shuffle_for_any_file_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lexmill.operators.ordering.BROADCAST_SHIFTS", 2)
    for book_id in range(5):
        (tmp_path / f"{book_id}.txt").write_text("1\n2\n")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        lines_df = read_book_files(spark, str(tmp_path))
        assert bag(lines_df) == Counter(
            (book_id, i, str(i)) for book_id in range(5) for i in (1, 2)
        )
    assert (
        "hashpartitioning"
        not in lines_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("whole_bytes, keys", [(0, 9), (10, 9), (10, 0), (1000, 9)])
def test_whole_file_and_split_reads_match_on_edge_cases(
    spark, tmp_path, monkeypatch, whole_bytes, keys
):
    monkeypatch.setattr("lexmill.sources.books.WHOLE_FILE_BYTES", whole_bytes)
    monkeypatch.setattr("lexmill.operators.distribution.BROADCAST_KEYS", keys)
    # Synthetic files with misplaced byte order marks and invalid UTF-8.
    contents = {
        "1-a.txt": b"a\r\r\nb\n\r",
        "1-b.txt": b"a longer middle part\n\n",
        "1-c.txt": BOM_UTF8 + b"end",
        "2.txt": b"caf\xe9\x85\n\xff\x00",
        "3.txt": BOM_UTF8 + b"\n" + BOM_UTF8,
        "4.txt": "é\u2028\x85\x0b".encode(),
        "5.txt.gz": b"packed\nlines",
        "6.txt": BOM_UTF8 * 2,
        "empty.txt": b"",
        "mark.txt": BOM_UTF8,
    }
    line_counts, expected = Counter(), Counter()
    for name, content in contents.items():
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
        for line in content.removeprefix(BOM_UTF8).splitlines():
            line_counts[name[0]] += 1
            expected[int(name[0]), line_counts[name[0]], line.hex().upper()] += 1

    lines_df = read_book_files(spark, str(tmp_path))
    assert lines_df.dtypes == [
        ("book_id", "bigint"),
        ("linenumber", "bigint"),
        ("text", "string"),
    ]
    assert bag(lines_df, "book_id", "linenumber", F.hex("text")) == expected


def test_file_name_without_book_id_raises(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("text")
    with pytest.raises(PySparkException, match="no book id"):
        read_book_files(spark, str(tmp_path)).collect()


def test_select_works_filters_by_ids_or_predicate(spark, awkward_folder):
    by_ids_df = books.select_works(
        spark, awkward_folder, works=[6, -4], fields=["shelf"]
    )
    assert bag(by_ids_df, "book_id", "shelf") == {(6, "Voyages"): 1, (-4, None): 260}
    by_title_df = books.select_works(
        spark, awkward_folder, works=F.col("title") == "Even", fields=[]
    )
    assert set(bag(by_title_df)) == {(6, 0, "good bad happy sad")}


def test_newswire_metadata_filters_by_story_id(spark, awkward_folder):
    assert bag(
        news.newswire_metadata(spark, awkward_folder, story_id=0), "story_id"
    ) == {(0,): 1}


def test_standard_stop_words_accepts_extra_words(spark):
    words = {
        row.word for row in standard_stop_words(spark, "german", ["fig"]).collect()
    }
    assert {"und", "fig"} <= words


def test_stop_words_are_removed_per_language(spark, tmp_path):
    languages = ["en", "en", "de", None]
    documents = [
        (doc_id, "The die, the chat", lang, "a", 0)
        for doc_id, lang in enumerate(languages)
    ]
    top_words_df = frequency.language_top_words(
        spark, write_tables(tmp_path, {"documents": documents}), k=1
    )
    expected = [("en", "die", 2), ("en", "chat", 2), ("de", "the", 2), (None, "the", 2)]
    assert bag(top_words_df, "lang", "word", "n") == Counter(expected)


def test_check_tables_reports_all_validation_errors(spark, tmp_path):
    pq.write_table(
        pa.table({"book_id": ["1"], "text": [""]}), tmp_path / "book_lines.parquet"
    )
    with pytest.raises(InputError) as exc_info:
        check_tables(spark, str(tmp_path), ["book_lines", "stop_words"])
    messages = (
        "book_id is string, not bigint",
        "no column byte_offset",
        "stop_words is missing",
    )
    for message in messages:
        assert message in str(exc_info.value)


@pytest.mark.parametrize("job", [keywords.book_tf_idf, streams.stream_bigram_graph])
@pytest.mark.parametrize(
    "column, complaint",
    [({"body": ["a"]}, "no column text"), ({"text": [1]}, "text is bigint")],
)
def test_jobs_reject_missing_column_or_type_mismatch(
    spark, tmp_path, job, column, complaint
):
    input_dir = write_tables(tmp_path, {})
    lines = pa.table({"book_id": [1], "byte_offset": [0], **column})
    pq.write_table(lines, tmp_path / "book_lines.parquet")
    with pytest.raises(InputError, match=complaint):
        job(spark, input_dir)


def test_read_table_reads_partition_columns_and_rejects_files_outside_partitions(
    spark, tmp_path
):
    lines = pa.table({"book_id": [1, 2], "byte_offset": [0, 0], "text": ["a", "b"]})
    pq.write_to_dataset(lines, tmp_path / "book_lines.parquet", ["book_id"])
    actual_df = read_table(spark, str(tmp_path), "book_lines")
    assert actual_df.toArrow().sort_by("book_id") == lines
    pq.write_table(lines, tmp_path / "book_lines.parquet" / "stray.parquet")
    with pytest.raises(InputError, match="outside its partitions"):
        read_table(spark, str(tmp_path), "book_lines")


@pytest.mark.parametrize("lost", ["story_id", "published_at", "text", "meta", "places"])
def test_column_missing_from_later_file_raises(spark, awkward_folder, tmp_path, lost):
    stories = pq.read_table(f"{awkward_folder}/newswire.parquet")
    input_dir = tmp_path / "new input"
    (input_dir / "newswire.parquet").mkdir(parents=True)
    for stem in "ab":
        pq.write_table(stories, input_dir / f"newswire.parquet/{stem}.parquet")
    source_df, doubled_df = (
        read_table(spark, str(path), "newswire") for path in (awkward_folder, input_dir)
    )
    assert (
        doubled_df.schema == source_df.schema
        and doubled_df.exceptAll(source_df.union(source_df)).isEmpty()
    )

    pq.write_table(stories.drop_columns(lost), input_dir / "newswire.parquet/c.parquet")
    with pytest.raises(
        InputError, match=f"newswire has no column {lost} in .*c.parquet"
    ):
        read_table(spark, str(input_dir), "newswire")


def test_check_shared_rejects_directory_not_shared_with_executors(
    spark, tmp_path, monkeypatch
):
    workspace.check_shared(spark, f"{tmp_path}/mounted")
    monkeypatch.setattr(workspace, "write_table", lambda df, path: df.limit(0))
    with pytest.raises(RuntimeError, match="do not share"):
        workspace.check_shared(spark, f"file://{tmp_path}/separate")


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in file
        for file in workspace.staged(spark.range(3), "numbers").inputFiles()
    )


def test_temporary_staged_table_is_cleaned_up(spark):
    shared_dir = Location(spark, workspace.shared_folder(spark))
    names_before = shared_dir.names()
    with workspace.staged_briefly(spark.range(3), "numbers") as staged_df:
        assert staged_df.count() == 3
    assert shared_dir.names() == names_before


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    mock_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.shared_folder(SimpleNamespace(sparkContext=mock_context, conf={}))


def test_large_book_is_written_to_multiple_files(
    spark, awkward_folder, tmp_path, many_partitions
):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "8.txt").write_text("day\n" * 30_000)
    report.analyse_books(
        spark, awkward_folder, files=f"{tmp_path}/files", output=f"{tmp_path}/out"
    )
    lines_df = spark.read.parquet(f"{tmp_path}/out/book_lines.parquet")
    rows_per_file = bag(lines_df.select("_metadata.file_path")).values()
    assert sum(rows_per_file) == 30_000 and max(rows_per_file) < 20_000
