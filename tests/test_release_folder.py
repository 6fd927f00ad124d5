"""Tests for release file discovery and parsing. All malformed lines are synthetic."""

import pytest

from termloom import (
    InvalidReleaseError,
    Profile,
    TableStore,
    load_release,
    process_release,
    read_release,
    read_snapshot,
    write_snapshot,
)
from termloom.model import CONCEPTS, MEMBERS, source_tables
from termloom.sources.delivery import check_lines
from termloom.sources.folder import check_folder, read_table
from tests.support import small_release
from tests.support.small_release import GB, SYN
from tests.support.tables import row_multiset, column_values, settings

(CONCEPT_TABLE,) = source_tables(name="concept_int")
(TEXT_TABLE,) = source_tables(name="description_no_no")
TEXT_HEADER = "id\tactive\tconceptId\tlanguageCode\ttypeId\tterm"


@pytest.fixture
def paths(tmp_path):
    return small_release.write_files(tmp_path)


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def read_text_as(spark, tmp_path, table, text):
    return read_table(spark, write(tmp_path / "t.txt", text), table).select(
        *table.family.columns
    )


def test_read_release_ignores_format_variations_and_unrelated_files(
    spark, tmp_path, small_dir
):
    root = tmp_path / "release [june] {1}"
    paths = small_release.write_files(root)
    for path in paths.values():
        lines = [
            line.split("\t") for line in path.read_text(encoding="utf-8").splitlines()
        ]
        write(
            path,
            "\ufeff"
            + "".join("\t".join([*line[::-1], "x"]) + "\r\n" for line in lines),
        )
    name = paths["concept_int"].name
    for ignored_path in (
        f"p/Full/Terminology/{name}",
        f"p/Snapshot/{name}",
        f"old/p/Snapshot/Terminology/{name}",
        f"p/Snapshot/Terminology/{name}.bak",
        f"p/Snapshot/Terminology/{name.lower()}",
        "p/Snapshot/Terminology/x_OtherRelationship_Snapshot_INT_1.txt",
    ):
        write(root / ignored_path, "id\tactive\n1\tnever\n")

    release = read_release(spark, str(root))
    assert row_multiset(release.stacked()) == row_multiset(
        read_snapshot(spark, small_dir).stacked()
    )


def test_release_round_trips_through_snapshot(spark, tmp_path, paths, small_dir):
    write_snapshot(read_release(spark, str(tmp_path)), str(tmp_path / "data"))
    snapshot = read_snapshot(spark, str(tmp_path / "data"))
    assert row_multiset(snapshot.stacked()) == row_multiset(
        read_snapshot(spark, small_dir).stacked()
    )
    assert set(column_values(snapshot[CONCEPTS], "effective_time")) == {
        20250101,
        20250601,
    }


def test_load_decodes_labels_and_logs_invalid_rows_without_dropping_them(
    spark, tmp_path, paths, caplog
):
    members_df = load_release(spark, str(tmp_path))[MEMBERS]
    assert set(column_values(members_df, "acceptability_id")) == {
        "tilrådd",
        "akseptabel",
        "999",
    }
    assert "description_no_no has 1 row(s) with an invalid language_code" in caplog.text


def test_text_is_read_verbatim(spark, tmp_path):
    terms = ['"open', 'a "b" c', "back\\", " padded ", "NA", "null", "#1"]
    terms += ["in\rside", "\0", "\U0001f9b4"]
    lines = "".join(f"005\t1\t1\tno\tt\t{term}\r\n" for term in terms)
    df = read_text_as(spark, tmp_path, TEXT_TABLE, f"{TEXT_HEADER}\r\n{lines}")
    assert row_multiset(df) == row_multiset(
        [("005", 1, "1", "no", "t", term) for term in terms]
    )


def test_handles_empty_missing_and_extra_fields(spark, tmp_path):
    text = "id\tactive\n1\t\n2\n\n\r\n\t\n3\t+1\tmore\n4\t-2\n4\t-2"
    df = read_text_as(spark, tmp_path, CONCEPT_TABLE, text)
    expected = [("1", None), ("2", None), (None, None), ("3", 1), ("4", -2), ("4", -2)]
    assert row_multiset(df) == row_multiset(expected)


def test_header_only_file_returns_empty_dataframe_with_schema(spark, tmp_path):
    df = read_text_as(spark, tmp_path, CONCEPT_TABLE, "id\tactive\n")
    assert (df.count(), df.dtypes) == (0, [("id", "string"), ("active", "bigint")])


def test_reads_large_file_in_splits(spark, tmp_path):
    text = "id\tactive\n" + "".join(f"{row_id}\t1\n" for row_id in range(2000))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = read_text_as(spark, tmp_path, CONCEPT_TABLE, text)
    assert row_multiset(df) == row_multiset(
        [(str(row_id), 1) for row_id in range(2000)]
    )


def test_reads_directory_of_part_files(spark, tmp_path):
    write(tmp_path / "t.txt" / "part-0", "id\tactive\n1\t1\n")
    write(tmp_path / "t.txt" / "part-1", "2\t0\n3\t1\n4\t1\n5\t1\n")
    write(tmp_path / "t.txt" / "_SUCCESS", "")
    df = read_table(spark, str(tmp_path / "t.txt"), CONCEPT_TABLE)
    assert sorted(column_values(df, "id")) == ["1", "2", "3", "4", "5"]


@pytest.mark.parametrize(
    "line", ["2\tx", "2\t1.0", "2\t 1", f"2\t{2**63}", "id\tactive"]
)
def test_rejects_unparseable_active_value(spark, tmp_path, line):
    with pytest.raises(ValueError, match="concept_int has 1 line") as exc_info:
        read_text_as(spark, tmp_path, CONCEPT_TABLE, f"id\tactive\n1\t1\n{line}\n")
    assert repr(line) in str(exc_info.value)


def test_rejects_unparseable_active_value_with_validation_disabled(
    spark, tmp_path, paths
):
    write(paths["concept_no"], "id\tactive\n1\tyes\n")
    with pytest.raises(ValueError, match="concept_no"):
        load_release(spark, str(tmp_path), validate=False)


def test_rejects_header_with_missing_column(spark, tmp_path, paths):
    write(paths["definition_no_no"], TEXT_HEADER.replace("typeId", "typeid") + "\n")
    with pytest.raises(ValueError, match="lacks type_id"):
        read_release(spark, str(tmp_path))


def test_rejects_missing_or_empty_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        read_release(spark, str(tmp_path / "nowhere"))
    with pytest.raises(FileNotFoundError, match="holds no"):
        read_release(spark, str(tmp_path))


def test_missing_file_error_includes_table_name(spark, tmp_path, paths):
    paths["language_nn_gp_no"].unlink()
    with pytest.raises(FileNotFoundError, match="language_nn_gp_no"):
        read_release(spark, str(tmp_path))


@pytest.mark.parametrize("package", ["older", ".old", "_old"])
def test_rejects_multiple_snapshot_files_for_one_table(spark, tmp_path, paths, package):
    write(
        tmp_path / package / "Snapshot/Terminology" / paths["concept_int"].name,
        "id\tactive\n",
    )
    with pytest.raises(ValueError, match="several snapshot files for concept_int"):
        read_release(spark, str(tmp_path))


@pytest.mark.parametrize("path", ["_t.txt", ".t.txt", ".old/t.txt"])
def test_reads_files_that_spark_treats_as_hidden(spark, tmp_path, path):
    df = read_table(spark, write(tmp_path / path, "id\tactive\n1\t1\n"), CONCEPT_TABLE)
    assert column_values(df, "id") == ["1"]


def test_invalid_rows_are_stored_with_file_path_and_line_number(spark, tmp_path):
    path = small_release.write_files(tmp_path / "in")["concept_int"]
    lines = ["id\tactive", "a\t2", "", "\r", *["b\t1"] * 900, "a\t2", "c", "d\t0"]
    write(path, "\n".join(lines))
    store = TableStore(spark, str(tmp_path / "out"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        load_release(spark, str(tmp_path / "in"), store.root)
    invalid_df = store.read("invalid_rows").filter("source_table = 'concept_int'")
    relative_path = str(path.relative_to(tmp_path / "in"))
    expected = [
        (relative_path, 2, "a"),
        (relative_path, 905, "a"),
        (relative_path, 906, "c"),
    ]
    assert row_multiset(
        invalid_df.select("file_path", "line_number", "id")
    ) == row_multiset(expected)
    assert store.read("concepts").filter("id = 'a'").count() == 2


def test_strict_load_raises_with_line_number_and_writes_nothing(spark, tmp_path, paths):
    with pytest.raises(InvalidReleaseError, match="line_number"):
        load_release(
            spark, str(tmp_path), str(tmp_path / "out"), validate=False, strict=True
        )
    assert not (tmp_path / "out").exists()


def test_profile_overrides_file_layout_and_labels(spark, tmp_path):
    for name, path in small_release.write_files(tmp_path / "usual").items():
        text = path.read_text(encoding="utf-8")
        write(tmp_path / "flat" / f"{name}.tsv", text.replace(SYN, "77"))
    profile = Profile(
        path_pattern=r"\w+\.tsv",
        file_patterns={name: f"{name}." for name in small_release.ROWS},
        labels={
            "descriptions": {"type_id": {"77": "synonym"}},
            "language_members": {"refset_id": {"777": "en-NO", GB: GB}},
        },
    )
    flat_tables = process_release(
        spark, str(tmp_path / "flat"), id_filter=["10", "100"], profile=profile
    )
    assert row_multiset(
        flat_tables.terms.filter("term_id IN ('e2', 'e7')").select(
            "term", "lc", "type_id"
        )
    ) == row_multiset(
        [("New wording", GB, "synonym"), ("Local bolt", "en-NO", "synonym")]
    )
    with pytest.raises(ValueError, match="cannot set concepts.type_id"):
        Profile(labels={"concepts": {"type_id": {}}})


def test_check_lines_handles_large_file_list(spark):
    files_df = spark.range(12_000).selectExpr(
        "id AS file_id", "'p/' || id || '.txt' AS file_path", "'active' AS header_line"
    )
    values_sql = f"array('{2**63 - 1}', '{2**63}', '-{2**63}', '+{'0' * 30}1', '1 ')"
    report_df = check_lines(
        files_df.selectExpr("file_id", f"explode({values_sql}) AS line_text"), files_df
    )
    assert row_multiset(report_df.select("n_lines", "n_bad_active")) == {(5, 2): 12_000}


def test_check_folder_validates_files_without_loading_release(spark, tmp_path, caplog):
    path = "p å+1%/Snapshot/T/x_Concept_Snapshot_INT.txt"
    write(tmp_path / path, "id\tactive\r\n1\t1\r\n\r\n2\n3\tx\tmore\n")
    unmatched_files = {"readme.txt": "About\n", "empty.txt": "", "_notes.txt": "a\nb\n"}
    unmatched_files |= {"cut.txt/part-0": "z\ty\n1\t2\n", "cut.txt/part-1": "3\n"}
    for unmatched_path, text in unmatched_files.items():
        write(tmp_path / unmatched_path, text)
    assert row_multiset(
        check_folder(spark, str(tmp_path)).drop("file_id")
    ) == row_multiset(
        [
            (path, "concept_int", 3, 1, 1, 1),
            ("readme.txt", None, 0, 0, 0, 0),
            ("empty.txt", None, 0, 0, 0, 0),
            ("_notes.txt", None, 1, 0, 0, 0),
            ("cut.txt", None, 2, 1, 0, 0),
        ]
    )
    assert "concept_no has no file" in caplog.text
