import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F
from caselake.ml.encoding import FrequencyIndexer, FrequencyIndexModel
from caselake.operators import lookup
from caselake.session import create_local_df
from tests.builders import values


def make_status_df(spark, *labels):
    return create_local_df(spark, [{"estado": x} for x in labels], "estado string")


def make_indexer(**params):
    return FrequencyIndexer(inputCols=["estado"], outputCols=["number"], **params)


@pytest.mark.usefixtures("tiny_slices")
def test_high_cardinality_indices_match_string_indexer(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    df = spark.range(2000).select((F.hash("id") % 300).cast("string").alias("estado"))
    expected_df = (
        StringIndexer(inputCol="estado", outputCol="number").fit(df).transform(df)
    )
    assert values(make_indexer().fit(df).transform(df)) == values(expected_df)


def test_null_and_unseen_labels_respect_handle_invalid(spark):
    model = make_indexer().fit(make_status_df(spark, "b", "a", "b", None))
    input_df = make_status_df(spark, None, "a", "new")
    assert values(model.transform(input_df)) == [
        (None, None),
        ("a", 1.0),
        ("new", None),
    ]
    with pytest.raises(PySparkException, match="unknown estado"):
        model.transform(input_df, {model.handleInvalid: "error"}).collect()


def test_save_and_load_preserves_labels_and_params(spark, tmp_path):
    model = make_indexer(indexNull=True, handleInvalid="commonest").fit(
        make_status_df(spark, "b", "b", None)
    )
    model.save(str(tmp_path / "index"))
    loaded_model = FrequencyIndexModel.load(str(tmp_path / "index"))
    assert values(loaded_model.transform(make_status_df(spark, None, "new"))) == [
        (None, 1.0),
        ("new", 0.0),
    ]
