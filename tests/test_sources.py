"""Round-trip tests for file sources and stores. All names and addresses are synthetic."""

import struct
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from modelyard.operators.forecasting import Forecaster
from modelyard.plans.campaigns.examples import ingest_campaign_files
from modelyard.plans.images.editing import ingest_image_folder
from modelyard.plans.recommenders.sql import MERGED_SCORES_SQL
from modelyard.session import map_concurrently
from modelyard.sources import folders, manifest
from modelyard.sources.campaign_files import read_campaign_folder
from modelyard.sources.model_store import ModelStore
from modelyard.sources.tables import read_table
from tests.helpers import mounted, to_sorted_tuples


def write_file_tree(root: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def make_single_row_bitmap(*colours: tuple[int, int, int]) -> bytes:
    scanline = b"".join(bytes(colour[::-1]) for colour in colours) + bytes(
        len(colours) % 4
    )
    return (
        struct.pack(
            "<2sI4xIIiiHH24x", b"BM", 54 + len(scanline), 54, 40, len(colours), 1, 1, 24
        )
        + scanline
    )


def test_campaign_and_label_are_parsed_from_file_name(spark, tmp_path, output):
    files = {
        "NOW_OPEN_OPEN.csv": b'Name,Mail,Tier,Seen\r\n" Lee, ""Bo""",bo@shop.example,gold,0\r\n',
        "old/a b+%_NOT_OPEN.csv": b'n,e,b,o\n"two\nlines","",,1\n',
        "spring_OPEN.csv.bak": b"n,e,b,o\nx,y,z,1\n",
        "spring_BOUNCE.csv": b"n,e,b,o\nx,y,z,1\n",
    }
    assert to_sorted_tuples(
        ingest_campaign_files(
            spark, write_file_tree(tmp_path / "files", files), output
        ),
        "opened",
    ) == [
        ("a b+%", 0, "two\nlines", None, None),
        ("NOW_OPEN", 1, ' Lee, "Bo"', "bo@shop.example", "gold"),
    ]


def test_image_ingestion_decodes_to_rgb_and_reports_corrupt_files(
    spark, tmp_path, output
):
    # The third file is corrupted on purpose.
    files = {
        "photo/é +%/7.bmp": make_single_row_bitmap((1, 2, 3), (200, 100, 0)),
        "style/8.bmp": make_single_row_bitmap((9, 9, 8)),
        "photo/9.png": b"broken",
    }
    root = write_file_tree(tmp_path / "my files", files)
    assert to_sorted_tuples(ingest_image_folder(spark, root, output), "image_id") == [
        (7, "photo", "é +%", 1, 2, bytes([1, 2, 3, 200, 100, 0])),
        (8, "style", None, 1, 1, bytes([9, 9, 8])),
    ]
    assert [
        row.image_id for row in spark.read.parquet(f"{output}/undecodable").collect()
    ] == [9]


def test_model_store_retains_versions_and_skips_incomplete_ones(spark, output):
    store = ModelStore(spark, output)
    first_model = Forecaster([1.0], 0.5, 3, 0.1)
    second_model = Forecaster([2.0], 0.0, 0, None)
    with pytest.raises(FileNotFoundError):
        store.folder("sales")
    store.save("sales", first_model)
    Path(output, "sales", "version-00002").mkdir()
    assert Forecaster.load(spark, store.folder("sales")) == first_model
    assert (store.save("sales", second_model), store.versions("sales")) == (3, [1, 3])
    assert [
        Forecaster.load(spark, store.folder("sales", version)) for version in (None, 1)
    ] == [second_model, first_model]


def test_existing_output_is_not_overwritten(spark, output):
    folders.store_table(spark.range(1), output)
    folders.write_settings(spark, output, {"run": 1})
    with pytest.raises(AnalysisException):
        folders.store_table(spark.range(2), output)
    with pytest.raises(FileExistsError):
        folders.write_settings(spark, output, {"run": 2})
    assert folders.read_settings(spark, output) == {"run": 1}


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.checkpoint_folder(cluster_session)


@pytest.fixture(params=["local", "mounted"])
def reach(request, spark):
    """Return a function that resolves a local directory to its local or mounted path."""
    return lambda folder: (
        mounted(spark, folder) if request.param == "mounted" else folder
    )


def test_manifest_lists_and_reads_each_file_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(manifest, "FILES_PER_PAGE", 5)
    monkeypatch.setattr(manifest, "LINKS_PER_SCAN", 2)
    monkeypatch.setattr(folders, "ENTRIES_PER_FETCH", 3)
    names = ["a.T", "_a b+%é.T", ".b/c.T", ".b/_d/e-f.T", ".b/g/.h.T"]
    names += ["_k=v/i.T", "_metadata/j.T", "_metadata.T"]
    files = {name: name.encode() for name in names} | {"none.T": b"", ".b/none.T": b""}
    root = mounted(
        spark, write_file_tree(tmp_path / "_my files", files | {".b/other.txt": b"x"})
    )
    file_manifest = manifest.FileManifest.of(spark, root, ".T")
    assert dict(file_manifest.files.select("file", "size").collect()) == {
        name: len(files[name]) for name in files
    }
    assert to_sorted_tuples(file_manifest.empty_files(), "file") == [
        (".b/none.T",),
        ("none.T",),
    ]
    assert to_sorted_tuples(file_manifest.read("text").drop("size"), "file") == [
        (name, name) for name in sorted(names)
    ]


def test_scratch_scope_cleans_up_only_its_own_files(spark, scratch_files):
    existing_df = folders.scratch_table(spark.range(3))
    files_before = scratch_files()
    with folders.scratch_scope(spark):
        map_concurrently(
            spark,
            lambda persist_fn: persist_fn(existing_df),
            [folders.materialise, folders.scratch_table],
        )
        assert scratch_files() - files_before
    assert not scratch_files() - files_before and existing_df.count() == 3


def test_reads_campaign_files_with_underscore_or_dot_prefix(spark, tmp_path, reach):
    names = [
        "2024a_OPEN.csv",
        "_promo_OPEN.csv",
        ".x_NOT_OPEN.csv",
        "_old/b_OPEN.csv",
        "_k=v_OPEN.csv",
    ]
    folder = write_file_tree(
        tmp_path / "in", dict.fromkeys(names, b"a,b,c,d\nAda,ada@example.org,gold,1\n")
    )
    sends_df = read_campaign_folder(spark, reach(folder)).select("campaign", "opened")
    assert to_sorted_tuples(sends_df, "campaign") == [
        (".x", 0),
        ("2024a", 1),
        ("_k=v", 1),
        ("_promo", 1),
        ("b", 1),
    ]


def test_large_campaign_file_is_split_when_multiline_is_disabled(spark, tmp_path):
    content = b"a,b,c,d\n" + b"Ada Made-Up,ada@example.org,gold,1\n" * 400_000
    sends_df = read_campaign_folder(
        spark, write_file_tree(tmp_path, {"a_OPEN.csv": content}), line_breaks=False
    )
    assert sends_df.rdd.getNumPartitions() > 1 and sends_df.count() == 400_000


def test_every_image_file_is_decoded_or_reported_as_undecodable(
    spark, tmp_path, output, reach
):
    valid_files = [
        "photo/cats/1.bmp",
        "photo/_new/2.bmp",
        "photo/.old/3.bmp",
        "_style/4.bmp",
        "photo/_5.bmp",
    ]
    corrupt_files = {
        "photo/6.bmp": b"",
        "photo/_new/7.bmp": b"",
        "photo/.old/8.bmp": b"made-up damage",
    }
    root = reach(
        write_file_tree(
            tmp_path / "in",
            dict.fromkeys(valid_files, make_single_row_bitmap((1, 2, 3)))
            | corrupt_files,
        )
    )
    images_df = ingest_image_folder(spark, root, output)
    assert to_sorted_tuples(
        images_df.select("image_id", "folder", "subfolder"), "image_id"
    ) == [
        (1, "photo", "cats"),
        (2, "photo", "_new"),
        (3, "photo", ".old"),
        (4, "_style", None),
        (None, "photo", None),
    ]
    undecodable_paths = {
        row.path for row in spark.read.parquet(f"{output}/undecodable").collect()
    }
    assert undecodable_paths == {f"{root}/{name}" for name in corrupt_files}
