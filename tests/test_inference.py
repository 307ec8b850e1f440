"""Test batch inference with saved models against per-row NumPy references. The models are synthetic."""

import math

import numpy as np
import pytest
from pytest import approx

from modelyard.operators.images.tensors import (
    export_conv_model,
    open_filters,
    image_input,
)
from modelyard.operators.inference import TENSOR_OUTPUT, SavedModel, array_input
from modelyard.plans.images import networks
from modelyard.plans.images.editing import read_image_pixels
from modelyard.sources.tables import SCHEMAS, read_table
from tests.helpers import (
    assert_rows_close,
    get_physical_plan,
    records,
    read_table_records,
    to_sorted_tuples,
)
from tests.pictures import row_to_image, resize_image, load_valid_images
from tests.test_images import build_mean_colour_model


@pytest.fixture
def saved(spark, tmp_path):
    """Return a factory that saves bytes as a model, run by `predict_fn` if given and as ONNX otherwise."""

    def save_model(content: bytes, predict_fn=None) -> SavedModel:
        (tmp_path / "model").write_bytes(content)
        loader_args = (
            [lambda model_bytes: lambda inputs: predict_fn(model_bytes, inputs)]
            if predict_fn
            else []
        )
        return SavedModel.load(spark, str(tmp_path / "model"), *loader_args)

    return save_model


def reference_feature_map(image: np.ndarray, layer: dict) -> np.ndarray:
    if (max_side := max(image.shape[:2])) > 600:
        image = resize_image(
            image, *(max(side * 600 // max_side, 1) for side in image.shape[:2])
        )
    patch_size = layer["patch"]
    filters = np.reshape(layer["weights"], (layer["channels"], -1))
    padded = np.pad(
        image / 255,
        [*((0, max(patch_size - side, 0)) for side in image.shape[:2]), (0, 0)],
    )
    y_offsets, x_offsets = (
        range(0, side - patch_size + 1, patch_size) for side in padded.shape[:2]
    )
    patches = [
        [padded[y : y + patch_size, x : x + patch_size].ravel() for x in x_offsets]
        for y in y_offsets
    ]
    return np.maximum(np.array(patches) @ filters.T, 0)


def reference_scores(
    data_dir: str, style_layers: list[dict], content_layer: dict, style_weight: float
) -> list[tuple]:
    images, scores = load_valid_images(data_dir), []
    for row in read_table_records(data_dir, "images"):
        render, style, photo = (
            images.get(row[key]) for key in ("image_id", "style_id", "content_id")
        )
        if row["folder"] != "render" or any(
            image is None for image in (render, style, photo)
        ):
            continue
        style_losses = []
        for render_map, target_map in (
            (reference_feature_map(render, layer), reference_feature_map(style, layer))
            for layer in style_layers
        ):
            gram_diff = np.einsum("yxc,yxd->cd", render_map, render_map) - np.einsum(
                "yxc,yxd->cd", target_map, target_map
            )
            style_losses.append((gram_diff**2).sum() / (2 * render_map.size) ** 2)
        render_map = reference_feature_map(render, content_layer)
        target_map = reference_feature_map(photo, content_layer)
        if render_map.shape == target_map.shape:
            content_loss = ((render_map - target_map) ** 2).sum() / 2
            scores.append(
                (
                    row["image_id"],
                    style_losses,
                    sum(style_losses),
                    content_loss,
                    style_weight * sum(style_losses) + content_loss,
                )
            )
    return sorted(scores)


def test_style_scores_match_reference_for_supplied_filters(spark, sample_dir):
    layers = {
        row["layer"]: row for row in read_table_records(sample_dir, "style_filters")
    }
    expected = reference_scores(
        sample_dir, [layers[f"style_{n}"] for n in range(1, 6)], layers["content"], 0.3
    )
    assert len(expected) > 10
    assert_rows_close(
        to_sorted_tuples(
            networks.style_score_from_pixels(spark, sample_dir), "image_id"
        ),
        expected,
        1e-11,
    )


def test_scoring_handles_edge_case_inputs_and_shared_style_content_layer(
    spark, odd_dir, output
):
    weights = np.random.default_rng(0).normal(size=54).astype(np.float32).tolist()
    valid_rows = [
        (5, "block.1/a", 3, 2, weights),
        (6, "b", 1, 4, weights[:12]),
        (7, "b", 1, 1, weights[:3]),
    ]
    invalid_rows = [
        (1, "b", 1, 1, [1.0, math.nan, 1.0]),
        (2, "b", 1, 2, weights[:3]),
        (3, "b", 0, 1, []),
    ]
    filters_df = spark.createDataFrame(
        valid_rows + invalid_rows, SCHEMAS["style_filters"]
    )
    first_layer, second_layer, *_ = records(filters_df)
    path = export_conv_model(
        filters_df, ["block.1/a", "b", "absent"], f"{output}/model"
    )
    model = SavedModel.load(spark, path, open_filters)
    images = load_valid_images(odd_dir)
    config = networks.StyleScoringConfig(["block.1/a", "b"], "b", 2.0)

    features_df = networks.extract_feature_maps(
        read_image_pixels(spark, odd_dir), model, config
    )
    assert get_physical_plan(features_df).count("predict(") == 1
    feature_maps = {
        row["subject_id"]: row["activations"]
        for row in records(features_df)
        if row["layer"] != "b"
    }
    assert feature_maps == {
        key: approx(reference_feature_map(image, first_layer).ravel())
        for key, image in images.items()
    }
    images_df = read_table(spark, odd_dir, "images")
    scores_df = networks.score_renders(
        images_df.withColumn("content_id", images_df.image_id), model, output, config
    )
    assert {
        (row.content_loss, row.total_loss / row.style_loss)
        for row in scores_df.collect()
    } == {(0.0, 2.0)}
    missing_layer_config = networks.StyleScoringConfig(["b"], "absent")
    assert (
        networks.score_renders(
            images_df, model, f"{output}/lacking", missing_layer_config
        ).count()
        == 0
    )


def test_predict_supports_multiple_inputs_and_outputs_and_respects_batch_size(
    spark, saved
):
    def predict_fn(model_bytes, inputs):
        products = (
            np.einsum("nij,nj->ni", inputs["matrix"], inputs["vector"]) * model_bytes[0]
        )
        return {
            "product": products,
            "batch": np.full(len(products), len(products)),
            "unused": None,
        }

    df = spark.range(20, numPartitions=2).selectExpr(
        "sequence(id, id + 5) AS m", "array(1, 0, -1) AS v"
    )
    inputs = {"vector": array_input("v", 3), "matrix": array_input("m", 2, 3)}
    batch, product = saved(b"\x07", predict_fn).predict(
        inputs, {"batch": TENSOR_OUTPUT, "product": TENSOR_OUTPUT}, batch_size=4
    )
    actual = df.select(
        product["shape"], product["values"], batch["values"][0]
    ).collect()
    assert [tuple(row) for row in actual] == [
        ([2], [-14.0, -14.0], size) for size in ([4] * 8 + [2] * 2) * 2
    ]


def test_onnx_inference_uses_graph_input_and_output_names(spark, odd_dir, saved):
    pytest.importorskip("onnxruntime")
    (mean_colour,) = saved(build_mean_colour_model()).predict(
        {"x": image_input(1000)}, {"y": TENSOR_OUTPUT}
    )
    actual = dict(
        read_image_pixels(spark, odd_dir)
        .select("image_id", mean_colour["values"])
        .collect()
    )
    images = load_valid_images(odd_dir)
    assert actual == {
        key: approx(image.mean(axis=(0, 1)) / 255, abs=1e-4)
        for key, image in images.items()
    }


def test_generates_one_image_per_valid_latent_vector(spark, saved, output):
    valid_rows = [(1, [0.5, -2.0]), (2, [0.5, -2.0]), (3, [0.0, 9.0])]
    invalid_rows = [(4, None), (5, [1.0]), (6, [1.0, None]), (7, [1.0, math.inf])]
    latents_df = spark.createDataFrame(valid_rows + invalid_rows, SCHEMAS["embeddings"])
    generator = saved(
        b"",
        lambda _, inputs: {
            "picture": np.tile(inputs["latent"][..., None, None], (4, 3))
        },
    )
    images = records(
        networks.generate_images(latents_df, generator, output, width=2), "vec_id"
    )
    assert [row_to_image(row)[:, 3, 2].tolist() for row in images] == [
        [191, 0],
        [191, 0],
        [127, 255],
    ]
