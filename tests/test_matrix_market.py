"""Tests for lossless Matrix Market round trips and rejection of invalid files.

All files written by these tests, including the corrupt ones, are synthetic.
"""

import gzip
import random
from collections import Counter
from pathlib import Path
from shutil import copytree, ignore_patterns

import pytest

from lexmill.plans.matrices import load_matrix_files
from lexmill.sources.matrix_market import SparseMatrix, export_counts, import_counts
from lexmill.sources.tables import InputError
from tests.support import bag, configured, table

INTEGER_BANNER = "%%MatrixMarket matrix coordinate integer general\n"
COUNTS_SCHEMA = "doc long, word string, n long"
TERMS = ["", " padded ", "two\nlines", 'quo"te', "%", "𝐚", "￿", "null", *"abcdef"]
CELLS = [
    (doc, term, random.Random(f"{doc}{term}").choice([1, 7, 2**40]))
    for doc in (-5, 0, 3, 2**50)
    for term in TERMS[doc % 3 :]
]


def read(spark, folder, *file_contents):
    for i, content in enumerate(file_contents):
        Path(folder, f"m{i}.mtx").write_text(content)
    return SparseMatrix.read(spark, str(folder))


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("an export")
    export_counts(
        table(spark, COUNTS_SCHEMA, CELLS), ["doc"], str(folder), file_entries=20
    )
    return folder


def test_round_trip_is_lossless(spark, export):
    docs = sorted({cell[0] for cell in CELLS})
    terms = sorted(TERMS)
    expected = [
        (
            docs.index(doc) + 1,
            terms.index(term) + 1,
            doc,
            term,
            n,
            len(docs),
            len(terms),
        )
        for doc, term, n in CELLS
    ]
    assert bag(import_counts(spark, str(export))) == Counter(expected)


def test_each_part_file_is_a_valid_matrix(export):
    entry_counts = []
    for file in sorted(export.glob("matrix/*/part-*")):
        banner, size_line, *entries = file.read_text().splitlines()
        assert (banner + "\n", size_line) == (
            INTEGER_BANNER,
            f"4 {len(TERMS)} {len(entries)}",
        )
        entry_counts.append(len(entries))
    assert entry_counts == [20, 20, len(CELLS) - 40]


@pytest.mark.parametrize(
    "lost, reason",
    [("manifest.json", "no finished export"), ("part=1", "not what manifest")],
)
def test_import_rejects_export_with_missing_file(spark, export, tmp_path, lost, reason):
    copytree(export, tmp_path / "copy", ignore=ignore_patterns(lost))
    with pytest.raises(InputError, match=reason):
        import_counts(spark, str(tmp_path / "copy"))


def test_import_rejects_export_with_modified_count(spark, export, tmp_path):
    copytree(export, tmp_path / "copy", ignore=ignore_patterns("*.crc"))
    (file,) = tmp_path.glob("copy/matrix/part=0/part-*")
    file.write_text(file.read_text().rstrip() + "0\n")
    with pytest.raises(InputError, match="not what manifest"):
        import_counts(spark, str(tmp_path / "copy"))


def test_empty_matrix_exports_one_header_only_file(spark, tmp_path):
    export_counts(table(spark, COUNTS_SCHEMA, []), ["doc"], str(tmp_path))
    assert [file.read_text() for file in tmp_path.glob("matrix/*/part-*")] == [
        INTEGER_BANNER + "0 0 0\n"
    ]
    assert import_counts(spark, str(tmp_path)).collect() == []


def test_reads_large_file_with_comments_across_splits(spark, tmp_path):
    rng = random.Random(1)
    entries = [
        (rng.randint(1, 90), rng.randint(1, 90), rng.randint(-9, 9))
        for _ in range(3000)
    ]
    entries.append((90, 90, 3001))
    body = "".join(
        f" {row}\t{column}  {n}\r\n% note\r\n\r\n" for row, column, n in entries
    )
    header = INTEGER_BANNER.upper() + "% a long preface\n" * 900 + "90 90 3001\n"
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        matrix = read(spark, tmp_path, header + body)
    assert (matrix.n_rows, matrix.n_cols, bag(matrix.entries)) == (
        90,
        90,
        Counter(entries),
    )


def test_reads_mixed_field_and_symmetry_types(spark, tmp_path):
    bodies = {
        "pattern symmetric": "3 3 2\n2 1\n3 3",
        "real skew-symmetric": "3 3 1\n3 1 2.5e-1",
    }
    files = [
        INTEGER_BANNER.replace("integer general", fmt) + body
        for fmt, body in bodies.items()
    ]
    (tmp_path / "packed.mtx.gz").write_bytes(
        gzip.compress(f"{INTEGER_BANNER}3 3 1\n1 1 4".encode())
    )
    expected = [
        (2, 1, 1.0),
        (1, 2, 1.0),
        (3, 3, 1.0),
        (3, 1, 0.25),
        (1, 3, -0.25),
        (1, 1, 4.0),
    ]
    matrix = read(spark, tmp_path, *files)
    assert bag(matrix.entries) == Counter(expected)
    matrix.write(f"{tmp_path}/again")
    assert bag(load_matrix_files(spark, "", files=f"{tmp_path}/again")) == Counter(
        expected
    )


@pytest.mark.parametrize(
    "files, reason",
    [
        ([INTEGER_BANNER + "2 2 2\n1 1 5\n"], "states 2 entries but has 1"),
        (
            [INTEGER_BANNER + "2 2 1\n3 1 5\n"],
            "'3 1 5', which is unreadable or outside",
        ),
        ([INTEGER_BANNER + "2 2 1\n1 1 0.5\n"], "unreadable"),
        ([INTEGER_BANNER + "2 2 1\n1 1\n"], "unreadable"),
        ([INTEGER_BANNER], "no size line"),
        (["2 2 1\n1 1 5\n"], "does not begin with"),
        (
            [INTEGER_BANNER.replace("coordinate", "array") + "1 1\n5\n"],
            "does not begin with",
        ),
        (
            [INTEGER_BANNER + "2 2 0\n", INTEGER_BANNER + "2 3 0\n"],
            "different dimensions",
        ),
        ([], "no matrix"),
    ],
)
def test_rejects_malformed_or_inconsistent_files(spark, tmp_path, files, reason):
    with pytest.raises(InputError, match=reason):
        read(spark, tmp_path, *files)
