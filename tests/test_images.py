"""Test image jobs against per-pixel references on greyscale, transparent, tiny, huge and corrupt images."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id
from pytest import approx

from modelyard.operators.images import edits
from modelyard.operators.images.augment import augment
from modelyard.operators.images.collage import (
    CollageSettings,
    make_collages,
    paste_in_corners,
)
from modelyard.operators.images.matching import match_prompts
from modelyard.plans.images import collages, editing, encoders
from tests.helpers import (
    assert_rows_close,
    get_physical_plan,
    records,
    read_table_records,
    to_sorted_tuples,
)
from tests.pictures import (
    assert_image_close,
    overlay_image,
    row_to_image,
    resize_image,
    rotate_image,
    shrunk,
    load_valid_images,
)


def index_by_id(df, key: str = "image_id") -> dict[int, dict]:
    return {row[key]: row for row in records(df)}


def halved(picture):
    return resize_image(picture, picture.shape[0] // 2, picture.shape[1] // 2)


def fitted(picture):
    max_side = max(*picture.shape[:2], 600)
    return resize_image(
        picture, *(max(side * 600 // max_side, 1) for side in picture.shape[:2])
    )


@pytest.mark.parametrize(
    ("job", "edit", "tolerance"),
    [
        (editing.image_resize, halved, 0.501),
        (editing.image_fit, fitted, 0.501),
        (editing.image_rotate, lambda picture: rotate_image(picture, 45), 0.501),
        (editing.image_crop_flip, lambda picture: picture[50:380, 20:380][::-1], 0),
    ],
)
def test_edits_match_reference(spark, odd_dir, job, edit, tolerance):
    expected = {
        image_id: edit(image) for image_id, image in load_valid_images(odd_dir).items()
    }
    rows = index_by_id(job(spark, odd_dir))
    assert rows.keys() == {
        image_id for image_id, image in expected.items() if image.size
    }
    for image_id, row in rows.items():
        assert_image_close(row, expected[image_id], tolerance)


def test_double_flip_is_identity_and_avoids_shuffle(spark, odd_dir):
    flipped_df = edits.flip(edits.flip(editing.read_images(spark, odd_dir)))
    originals = load_valid_images(odd_dir)
    assert "Exchange" not in get_physical_plan(flipped_df)
    for image_id, row in index_by_id(flipped_df).items():
        assert_image_close(row, originals[image_id])


def test_pixel_normalisation_is_reversible(spark, odd_dir):
    rows = index_by_id(editing.pixel_normalise(spark, odd_dir))
    originals = load_valid_images(odd_dir, "photo", "style", "render")
    assert rows.keys() == originals.keys()
    for image_id, row in rows.items():
        bgr = np.reshape(row["network_input"], (row["height"], row["width"], 3)) + (
            103.939,
            116.779,
            123.68,
        )
        assert bgr[:, :, ::-1] == approx(originals[image_id], abs=1e-4)


def test_training_set_is_labelled_batched_and_square(spark, odd_dir, output):
    rows = index_by_id(
        editing.prepare_training_set(
            editing.read_images(spark, odd_dir), output, side=5, batch_size=8
        )
    )
    originals = load_valid_images(odd_dir)
    subfolders = {
        row["image_id"]: row["subfolder"]
        for row in read_table_records(odd_dir, "images")
    }
    assert Counter(row["batch_no"] for row in rows.values()) == Counter(
        position // 8 for position in range(len(originals))
    )
    for image_id, row in rows.items():
        assert (
            row["class_index"]
            == {"B": 0, "b": 1, "é +%": 2, None: None}[subfolders[image_id]]
        )
        assert row["pixel_values"] == approx(
            resize_image(originals[image_id], 5, 5).ravel() / 255, abs=1e-6
        )


def test_augmented_images_match_sampled_parameters(spark, odd_dir):
    rows = records(editing.image_augment(spark, odd_dir), "image_id", "variant_no")
    originals = load_valid_images(odd_dir, "character")
    assert [(row["image_id"], row["variant_no"]) for row in rows] == [
        (image_id, variant_no)
        for image_id in sorted(originals)
        for variant_no in range(2000)
    ]
    assert {row["scale"] for row in rows} == {0.1, 0.2, 0.3}
    assert {row["angle"] for row in rows} == set(range(360))
    assert np.mean([row["flipped"] for row in rows]) == approx(0.5, abs=0.03)
    for row in rows[::29] + [row for row in rows if row["angle"] % 90 == 0]:
        rotated = rotate_image(
            shrunk(originals[row["image_id"]], row["scale"]), row["angle"]
        )
        assert_image_close(row, rotated[::-1] if row["flipped"] else rotated, 1.501)


def test_collages_match_sampled_parameters(spark, odd_dir):
    originals = load_valid_images(odd_dir)
    rows = records(collages.collage_generate(spark, odd_dir), "collage_no")
    scaled_characters = {
        image_id: shrunk(image, 0.3)
        for image_id, image in load_valid_images(odd_dir, "character").items()
    }
    assert [row["collage_no"] for row in rows] == list(range(2000))
    pair_counts = Counter((row["background_id"], row["character_id"]) for row in rows)
    assert len(pair_counts) == 12 and min(pair_counts.values()) > 120
    for row in rows[:300]:
        background = originals[row["background_id"]]
        character = scaled_characters[row["character_id"]]
        margin = np.subtract(background.shape, character.shape)[:2]
        offset = (row["top_row"], row["left_column"])
        if margin.min() < 0:
            assert offset == (None, None)
            assert_image_close(row, background)
        else:
            assert (offset < np.maximum(margin, 1)).all()
            assert_image_close(row, overlay_image(background, character, *offset), 1)


def test_layers_are_composited_in_order(spark, odd_dir):
    originals = load_valid_images(odd_dir)
    rows = records(collages.collage_layered(spark, odd_dir))
    assert {len(set(row["character_ids"])) - len(row["top_rows"]) for row in rows} == {
        0
    }
    assert {len(row["character_ids"]) for row in rows} == {1, 2, 3}
    for row in rows[:300]:
        canvas = originals[row["background_id"]]
        for character_id, top, left in zip(
            row["character_ids"], row["top_rows"], row["left_columns"]
        ):
            fits = np.subtract(canvas.shape, originals[character_id].shape).min() >= 0
            assert fits == (top >= 0) == (left >= 0)
            canvas = (
                overlay_image(canvas, originals[character_id], top, left)
                if fits
                else canvas
            )
        assert_image_close(row, canvas)


def test_composites_all_augmented_characters_on_blank_canvas(spark, odd_dir):
    characters_df = editing.read_images(spark, odd_dir, "character")
    originals = load_valid_images(odd_dir, "character")
    settings = CollageSettings(
        count=6, layer_counts=None, scale=0.4, vary=True, blank_size=(30, 40)
    )
    for row in records(make_collages(characters_df.limit(0), characters_df, settings)):
        assert row["background_id"] is None
        assert [layer["character_id"] for layer in row["layers"]] == sorted(originals)
        canvas = np.full((30, 40, 3), 255.0)
        for layer in row["layers"]:
            transform = layer["change"]
            rotated = np.floor(
                rotate_image(
                    shrunk(originals[layer["character_id"]], transform["scale"]),
                    transform["angle"],
                )
                + 0.5
            )
            canvas = overlay_image(
                canvas,
                rotated[::-1] if transform["flipped"] else rotated,
                layer["top_row"],
                layer["left_column"],
            )
        assert np.mean(np.abs(row_to_image(row) - canvas) <= 1) > 0.99


def test_collages_without_characters_return_unmodified_backgrounds(
    spark, odd_dir, output
):
    backgrounds_df = editing.read_images(spark, odd_dir, "background")
    originals = load_valid_images(odd_dir)
    rows = records(
        collages.generate_collages(
            backgrounds_df, backgrounds_df.limit(0), output, count=5
        )
    )
    assert [(row["character_id"], row["top_row"]) for row in rows] == [(None, None)] * 5
    assert_image_close(rows[0], originals[rows[0]["background_id"]])


def test_corner_overlay_aligns_characters_to_edges(spark, odd_dir):
    originals = load_valid_images(odd_dir)
    rows = records(collages.overlay_corners(spark, odd_dir))
    background = originals[min(load_valid_images(odd_dir, "background"))]
    assert (
        len({(row["character_id"], row["corner"]) for row in rows})
        == len(rows)
        == 3 * 4
    )
    for row in rows:
        height, width, _ = originals[row["character_id"]].shape
        top = (12 - height) * ("bottom" in row["corner"])
        left = (15 - width) * ("right" in row["corner"])
        assert (row["centre_row"], row["centre_column"]) == (
            top + height // 2,
            left + width // 2,
        )
        assert_image_close(
            row, overlay_image(background, originals[row["character_id"]], top, left)
        )


def test_corner_overlay_falls_back_to_white_background(spark, odd_dir):
    characters_df = editing.read_images(spark, odd_dir, "character")
    rows = records(
        paste_in_corners(characters_df.limit(0), characters_df, ["top_left"])
    )
    assert [(row["height"], row["width"], row["pixels"][-1]) for row in rows] == [
        (600, 800, 255)
    ] * 4


def test_generator_outputs_are_clipped_and_rounded_down(spark, odd_dir):
    rows = index_by_id(encoders.generated_image_export(spark, odd_dir), "subject_id")
    feature_maps = {
        row["subject_id"]: row
        for row in read_table_records(odd_dir, "encoder_outputs")
        if row["layer"] == "style_1"
    }
    assert len(rows) > 30
    for subject_id, row in rows.items():
        values = np.reshape(
            feature_maps[subject_id]["activations"], (row["height"], row["width"], -1)
        )[:, :, :3]
        assert_image_close(row, np.floor(np.clip((values + 1) / 2, 0, 1) * 255))


def test_prompt_matching_is_independent_of_page_size(spark, odd_dir):
    images_df = encoders.read_image_embeddings(spark, odd_dir)
    prompts_df = encoders.read_prompts(spark, odd_dir)
    paginated, single_page = (
        to_sorted_tuples(
            match_prompts(images_df, prompts_df, 32, prompts_per_page=size),
            "image_id",
            "prompt_id",
        )
        for size in (2, 100)
    )
    assert_rows_close(paginated, single_page)


def build_mean_colour_model() -> bytes:
    """Build an ONNX model that averages over height and width by encoding its protobuf fields manually."""

    def encode_field(number: int, *parts: bytes | int) -> bytes:
        if isinstance(parts[0], int):
            return bytes([number << 3, parts[0]])
        return bytes([number << 3 | 2, sum(map(len, parts))]) + b"".join(parts)

    ints_attribute_type = b"\xa0\x01\x07"
    axes = encode_field(
        5,
        encode_field(1, b"axes"),
        encode_field(8, 1),
        encode_field(8, 2),
        ints_attribute_type,
    )
    float_type = encode_field(2, encode_field(1, encode_field(1, 1)))
    node = encode_field(
        1,
        encode_field(1, b"x"),
        encode_field(2, b"y"),
        encode_field(4, b"ReduceMean"),
        axes,
    )
    graph = encode_field(
        7,
        node,
        encode_field(2, b"g"),
        encode_field(11, encode_field(1, b"x"), float_type),
        encode_field(12, encode_field(1, b"y"), float_type),
    )
    return encode_field(1, 8) + graph + encode_field(8, encode_field(2, 13))


def test_saved_onnx_model_embeds_images_of_any_size(spark, odd_dir, tmp_path, output):
    pytest.importorskip("onnxruntime")
    (tmp_path / "model.onnx").write_bytes(build_mean_colour_model())
    embeddings_df = encoders.embed_images(
        editing.read_image_pixels(spark, odd_dir),
        str(tmp_path / "model.onnx"),
        output,
        batch_size=3,
    )
    expected = [
        (image_id, (image.mean(axis=(0, 1)) / 255).tolist())
        for image_id, image in sorted(load_valid_images(odd_dir).items())
    ]
    assert_rows_close(
        to_sorted_tuples(embeddings_df, "image_id"), expected, tolerance=1e-4
    )


def test_augment_distributes_single_image_across_partitions(spark):
    schema = "image_id long, height int, width int, channels int, pixels binary"
    image_df = spark.createDataFrame([(1, 60, 60, 3, bytes(10_800))], schema)
    partition_counts = (
        augment(image_df, "image_id", 2000, 0.5)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_counts) > 2
        and sum(count for _, count in partition_counts) == 2000
    )
