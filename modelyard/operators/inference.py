"""Shuffle-free batch inference for saved models with named tensor inputs and outputs."""

import inspect
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple, Self

import numpy as np
from pyspark import Broadcast
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructField, StructType

from modelyard.sources.folders import read_bytes
from modelyard.sources.weights import MAX_MODEL_BYTES

# Model inputs and outputs are tensors keyed by name. The first axis of each is the batch dimension.
Tensors = Mapping[str, np.ndarray]
TensorModel = Callable[[Tensors], Tensors]


class InputSpec(NamedTuple):
    """Conversion from a row's ``columns`` to an input ``tensor``. Array columns need fixed ``shapes``."""

    columns: Sequence[str]
    shapes: Sequence[list[int] | None]
    tensor: Callable[..., np.ndarray]


class OutputSpec(NamedTuple):
    """Conversion from a row's output tensor to the ``values`` of a struct with DDL schema ``fields``."""

    fields: str
    values: Callable[[np.ndarray], Sequence]


def array_input(column: str, *shape: int) -> InputSpec:
    """Build an input spec for an array column holding a fixed-shape tensor in row-major order."""
    return InputSpec([column], [list(shape)], np.asarray)


TENSOR_OUTPUT = OutputSpec(
    "shape array<int>, values array<double>",
    lambda tensor: (np.array(tensor.shape, np.int32), tensor.astype(float).ravel()),
)


def open_onnx_graph(content: bytes) -> TensorModel:
    """Load an ONNX model, using the input and output names from its graph. Requires ONNX Runtime."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        content, options, providers=["CPUExecutionProvider"]
    )
    output_names = [output.name for output in session.get_outputs()]
    # ONNX type strings look like "tensor(int64)", and "float" means float32.
    dtypes = {
        arg.name: arg.type.replace("(float)", "(float32)")[7:-1]
        for arg in session.get_inputs()
    }

    def predict(inputs: Tensors) -> Tensors:
        input_feed = {
            name: inputs[name].astype(dtype) for name, dtype in dtypes.items()
        }
        return dict(zip(output_names, session.run(output_names, input_feed)))

    return predict


@dataclass(frozen=True)
class SavedModel:
    """The broadcast ``content`` of a model file and the function that deserialises it once per worker."""

    content: Broadcast
    open_model: Callable[[bytes], TensorModel]

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        open_model: Callable[[bytes], TensorModel] = open_onnx_graph,
    ) -> Self:
        """Read and broadcast a model file of any format after checking its size."""
        return cls(
            spark.sparkContext.broadcast(read_bytes(spark, path, MAX_MODEL_BYTES)),
            open_model,
        )

    def predict(
        self,
        inputs: Mapping[str, InputSpec],
        outputs: Mapping[str, OutputSpec],
        batch_size: int = 64,
    ) -> list[Column]:
        """Return one struct column per named output. Columns in the same ``select`` share one model call.

        The model receives up to ``batch_size`` rows at a time. Rows with different tensor shapes are run
        separately and never padded, so a result does not depend on the other rows in its batch. Inputs must
        not be null.
        """
        input_cols = [column for spec in inputs.values() for column in spec.columns]
        output_schemas = [StructType.fromDDL(spec.fields) for spec in outputs.values()]
        # ``predict_batch_udf`` returns a flat struct, so the fields of all outputs are numbered sequentially.
        data_types = [field.dataType for schema in output_schemas for field in schema]
        flat_schema = StructType(
            [
                StructField(f"field_{index}", dtype)
                for index, dtype in enumerate(data_types)
            ]
        )

        def make_predict_fn() -> Callable[..., list[dict]]:
            model = self.open_model(self.content.value)

            def predict_fn(*arrays: np.ndarray) -> list[dict]:
                return [
                    dict(zip(flat_schema.names, row))
                    for row in _run_batch(model, arrays, inputs, outputs)
                ]

            # Spark inspects the signature to determine how many columns to pass.
            param_names = [f"column_{index}" for index in range(len(input_cols))]
            predict_fn.__signature__ = inspect.Signature(
                [
                    inspect.Parameter(name, inspect.Parameter.POSITIONAL_ONLY)
                    for name in param_names
                ]
            )
            return predict_fn

        shapes = [shape for spec in inputs.values() for shape in spec.shapes]
        predictions = predict_batch_udf(
            make_predict_fn,
            return_type=flat_schema,
            batch_size=batch_size,
            input_tensor_shapes=shapes if any(shapes) else None,
        )(*input_cols)
        fields = (predictions[name] for name in flat_schema.names)
        return [
            struct(*[next(fields).alias(name) for name in schema.names])
            for schema in output_schemas
        ]


def _run_batch(
    model: TensorModel,
    arrays: Sequence,
    inputs: Mapping[str, InputSpec],
    outputs: Mapping[str, OutputSpec],
) -> list[list]:
    """Run the model on a batch of column arrays and return a flat list of output values per row."""
    columns = iter(arrays)
    rows_by_shape = defaultdict(list)
    results = [[] for _ in arrays[0]]
    tensors = [
        list(map(spec.tensor, *islice(columns, len(spec.columns))))
        for spec in inputs.values()
    ]
    for row, row_tensors in enumerate(zip(*tensors)):
        rows_by_shape[tuple(tensor.shape for tensor in row_tensors)].append(row)
    for rows in rows_by_shape.values():
        predictions = model(
            {
                name: np.stack([batch[row] for row in rows])
                for name, batch in zip(inputs, tensors)
            }
        )
        for name, spec in outputs.items():
            for row, tensor in zip(rows, predictions[name], strict=True):
                results[row] += spec.values(tensor)
    return results
