import json
import os

import pytest
from caselake.sources.lake import read_trusted
from tests.builders import data_files, values


@pytest.fixture
def raw(tmp_path):
    return str(tmp_path / "raw")


@pytest.fixture
def trusted(tmp_path):
    return str(tmp_path / "trusted")


def test_read_trusted_raises_when_jvm_cannot_decode_year_partition_paths(
    spark, trusted
):
    original_encoding = spark._jvm.System.setProperty(
        "sun.jnu.encoding", "ANSI_X3.4-1968"
    )
    try:
        with pytest.raises(OSError, match="UTF-8 locale"):
            read_trusted(spark, trusted)
    finally:
        spark._jvm.System.setProperty("sun.jnu.encoding", original_encoding)
