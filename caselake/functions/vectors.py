"""Conversion of MLlib vectors for tools that do not support them."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from caselake.functions.columns import ColumnLike, as_column


def vector_to_dense_array(vector: ColumnLike) -> Column:
    """Convert a sparse or dense vector to an array, including zeros. Nulls are preserved."""
    vector = as_column(vector)
    return F.when(vector.isNotNull(), vector_to_array(vector))


def vector_to_json(vector: ColumnLike) -> Column:
    """Serialize a vector as a JSON array, such as [34.0,0.0,1.0]."""
    return F.to_json(vector_to_dense_array(vector))
