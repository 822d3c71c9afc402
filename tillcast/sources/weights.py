"""Model parameters stored as a long-format table ``(model_name, tensor, row_no, col_no, weight)``.

Matrix rows are inputs and columns are outputs, so a layer computes ``x @ W + b``. A vector has only row 0.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.errors import InvalidInputError

Tensors = dict[str, np.ndarray]
Shapes = Mapping[str, tuple[int, int]]


def collect_tensors(weights_df: DataFrame, model_name: str, shapes: Shapes) -> Tensors:
    """Collect a model's tensors to the driver. ``shapes`` limits the rows collected, and any mismatch is an error."""
    n_elements = sum(n_rows * n_cols for n_rows, n_cols in shapes.values())
    model_df = weights_df.filter(
        (F.col("model_name") == model_name) & F.col("tensor").isin(*shapes)
    )
    elements = (
        model_df.select("tensor", "row_no", "col_no", "weight")
        .limit(n_elements + 1)
        .toArrow()
    )
    elements = elements.sort_by([("row_no", "ascending"), ("col_no", "ascending")])
    tensors = {}
    for name, shape in shapes.items():
        tensor_elements = elements.filter(pc.field("tensor") == name)
        indices = np.stack(
            [tensor_elements["row_no"].to_numpy(), tensor_elements["col_no"].to_numpy()]
        )
        if not np.array_equal(indices, np.indices(shape).reshape(2, -1)):
            raise InvalidInputError(
                f"Model {model_name} has no {shape[0]} x {shape[1]} tensor {name}"
            )
        tensors[name] = (
            tensor_elements["weight"].to_numpy().astype(float).reshape(shape)
        )
    return tensors


def tensors_to_dataframe(
    spark: SparkSession, model_name: str, tensors: Tensors
) -> DataFrame:
    """Convert tensors to the long-format DataFrame that :func:`collect_tensors` reads."""
    arrow_tables = []
    for name, matrix in tensors.items():
        row_no, col_no = np.indices(matrix.shape, dtype=np.int64).reshape(2, -1)
        index_columns = {
            "tensor": pa.repeat(name, matrix.size),
            "row_no": row_no,
            "col_no": col_no,
        }
        arrow_tables.append(
            pa.table(index_columns | {"weight": matrix.ravel().astype(float)})
        )
    weights_df = spark.createDataFrame(pa.concat_tables(arrow_tables).combine_chunks())
    return weights_df.select(F.lit(model_name).alias("model_name"), "*")
