import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tillcast.sources import downloads
from tillcast.sources.files import Folder
from tillcast.sources.tables import create_small_dataframe


@pytest.fixture
def predictions(spark):
    rows = [(7, line_no, 10.0**line_no) for line_no in range(12, 0, -1)] + [
        (-3, 1, 0.0)
    ]
    return create_small_dataframe(
        spark, rows, "file_id bigint, line_no int, prediction double"
    )


def read_csv_contents(root):
    return sorted((path.parent.name, path.read_text()) for path in root.glob("*/*.csv"))


def test_mounted_export_matches_remote_export_without_spark_writer(
    predictions, tmp_path, monkeypatch
):
    with monkeypatch.context() as patched:
        patched.setattr(Folder, "mounted_path", lambda folder: None)
        downloads.export_predictions_by_file(predictions, f"{tmp_path}/remote")
    monkeypatch.delattr(DataFrameWriter, "csv")
    downloads.export_predictions_by_file(predictions, f"file://{tmp_path}/my files")
    assert len(read_csv_contents(tmp_path / "remote")) == 2
    assert read_csv_contents(tmp_path / "my files") == read_csv_contents(
        tmp_path / "remote"
    )
    assert (tmp_path / "my files/_SUCCESS").exists()


def test_large_file_is_written_in_ordered_chunks(predictions, tmp_path, monkeypatch):
    monkeypatch.setattr(downloads, "LINES_PER_OUTPUT_CHUNK", 8)
    downloads.export_predictions_by_file(predictions, f"{tmp_path}/out")
    parts = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("out/file_id=7/*"))
    ]
    assert [[line.split(",")[0] for line in part] for part in parts] == [
        ["line_no", *map(str, range(1, 8))],
        ["line_no", *map(str, range(8, 13))],
    ]


def test_export_raises_if_output_directory_exists(predictions, tmp_path):
    with pytest.raises(FileExistsError):
        downloads.export_predictions_by_file(predictions, str(tmp_path))


def test_chunk_write_is_idempotent_on_task_retry(tmp_path):
    batch = pa.record_batch({"file_id": [4], "chunk": [0], "text": ["1,9.0"]})
    for _ in range(2):
        list(downloads._write_chunks([batch], tmp_path))
    assert [path.read_text() for path in tmp_path.glob("*/*")] == [
        "line_no,prediction\n1,9.0\n"
    ]
