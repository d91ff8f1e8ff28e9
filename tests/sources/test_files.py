import pytest
from pyspark.sql.types import StructType

from tabwright.operators.columns import MissingColumnError
from tabwright.sources.files import Location, require_disjoint_paths
from tabwright.sources.tables import read_table, write_table


def test_write_json_overwrites_existing_file(spark, tmp_path):
    location = Location(spark, f"{tmp_path}/deep/note.json")
    for document in ({"温泉": 0.1}, [None]):
        location.write_json(document)
        assert location.read_json() == document
    assert Location(spark, str(tmp_path)).find("*/*") == ["deep/note.json"]


@pytest.mark.parametrize(
    "output", ["/data/in", "file:/data/in/", "/data", "/data/x/../in/out"]
)
def test_output_path_overlapping_input_is_rejected(spark, output):
    require_disjoint_paths(spark, ["/data/in", "/data/in"], ["/data/in2", None])
    with pytest.raises(ValueError, match="overlaps"):
        require_disjoint_paths(spark, ["/data/in"], [output])


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="left alone"):
        write_table(spark.range(3), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_write_table_replaces_partial_output_of_interrupted_run(spark, tmp_path):
    (tmp_path / "out" / "_temporary").mkdir(parents=True)
    (tmp_path / "out" / "part-00000-unfinished.parquet").write_text("cut off")
    assert write_table(spark.range(3), f"{tmp_path}/out").count() == 3


def test_directory_is_removed_only_by_its_creator(spark, tmp_path):
    creator = Location(spark, f"{tmp_path}/made")
    other = Location(spark, f"{tmp_path}/made")
    creator.make_folder()
    other.make_folder()
    other.remove_if_made_here()
    assert other.exists()
    creator.remove_if_made_here()
    assert not other.exists()


def test_missing_parquet_column_raises(spark, tmp_path):
    write_table(spark.range(3), f"{tmp_path}/ids")
    with pytest.raises(MissingColumnError, match="no column size"):
        read_table(
            spark, f"{tmp_path}/ids", StructType.fromDDL("id bigint, size double")
        )


def test_failed_json_write_preserves_existing_file(spark, tmp_path):
    location = Location(spark, f"{tmp_path}/model.json")
    location.write_json({"version": 1})
    with pytest.raises(TypeError):
        location.write_json({"version": object()})
    assert location.read_json() == {"version": 1}


def test_rename_over_replaces_existing_destination(spark, tmp_path):
    (tmp_path / "model.json").write_text("1")
    (tmp_path / "draft").write_text("2")
    location = Location(spark, f"{tmp_path}/model.json")
    location._rename_over(Location(spark, f"{tmp_path}/draft")._path)
    assert location.read_json() == 2
