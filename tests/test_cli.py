"""Tests for the CLI commands, in the order an operator would run them to set up a data lake."""

import json
from dataclasses import replace

import pytest

from caselake.cli import main
from caselake.plans.tables import load
from caselake.records import MONTH_PARTITION
from caselake.sources.lake import replace_table
from tests.builders import data_files, record, make_trusted_df, values


def run(job, **options):
    main(
        [
            job,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.mark.usefixtures("spark")
def test_ingest_requires_feed_url(tmp_path):
    with pytest.raises(SystemExit, match="--feed-url"):
        run("ingest", landing=tmp_path)


def test_train_writes_index_for_every_label(spark, tmp_path):
    outcomes = ("Activo", "Recuperado", "Recuperado")
    records = [
        record(n, fuente_tipo_contagio=f"fuente {n % 61}", recuperado=outcomes[n % 3])
        for n in range(900)
    ]
    replace_table(
        make_trusted_df(spark, records), str(tmp_path / "trusted"), MONTH_PARTITION
    )
    run("train", trusted=tmp_path / "trusted", output=tmp_path / "out")
    labels_df = spark.read.parquet(str(tmp_path / "out/_labels"))
    assert values(labels_df, "label_index") == [0, *range(61)]
