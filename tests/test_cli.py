"""End-to-end CLI tests, from release files to published tables."""

import pytest

from termloom import TableStore, read_published
from termloom.cli import main
from termloom.extracts.selection import EXTRACTS
from tests.support import small_release
from tests.support.tables import column_values

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def input_dir(tmp_path):
    small_release.write_files(tmp_path / "in")
    return str(tmp_path / "in")


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "out"))


def test_flatten_applies_id_filter_and_limit(input_dir, store, capsys):
    options = ["--id-filter=9,100,30", "--limit=-1", "--no-validate"]
    assert main(["flatten", input_dir, store.root, *options]) == 0
    assert column_values(read_published(store).ids, "concept_id") == ["100", "30"]
    assert main(["show", store.root, "terms"]) == 0
    assert "Local bolt" in capsys.readouterr().out


def test_load_reads_profile_from_file(spark, input_dir, tmp_path):
    profile_path = tmp_path / "profile.json"
    profile_path.write_text(
        '{"labels": {"language_members": {"refset_id": {"777": "en-NO"}}}}'
    )
    assert (
        main(["load", input_dir, str(tmp_path / "data"), f"--profile={profile_path}"])
        == 0
    )
    members_df = spark.read.parquet(str(tmp_path / "data/language_members.parquet"))
    assert column_values(members_df.filter("refset_id = 'en-NO'"), "id") == ["x2"]


def test_strict_mode_rejects_invalid_release(input_dir, store, caplog):
    assert main(["flatten", input_dir, store.root, "--strict"]) == 1
    assert "invalid" in caplog.text
    assert store.versions() == []
