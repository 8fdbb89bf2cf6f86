import subprocess
import sys
from datetime import datetime
from pathlib import Path
from shutil import which

import pytest

import caselake
from tests.builders import record, values

EARLY = datetime(2020, 7, 1)
LATE = datetime(2020, 8, 1)
EXPECTED_MERGED_ROWS = [
    (1, "NEW"),
    (2, "STORED"),
    (3, "STORED"),
    (4, "STORED"),
    (5, "NEW"),
]
STUB_CONNECTOR = """import java.sql.*;
import java.util.Properties;
public class Stub implements Driver {
  static {
    try { DriverManager.registerDriver(new Stub()); } catch (SQLException e) { }
  }
  public Connection connect(String url, Properties login) throws SQLException {
    throw new SQLException("the stub was reached");
  }
  public boolean acceptsURL(String url) { return url.startsWith("jdbc:stub:"); }
  public DriverPropertyInfo[] getPropertyInfo(String url, Properties login) { return null; }
  public int getMajorVersion() { return 1; }
  public int getMinorVersion() { return 0; }
  public boolean jdbcCompliant() { return false; }
  public java.util.logging.Logger getParentLogger() { return null; }
}"""
STUB_JOB = """import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from caselake.sources.database import Database
settings = {"spark.master": "local", "spark.jars": "stub.jar", "spark.ui.enabled": "false"}
spark = SparkSession.builder.config(map=settings).getOrCreate()
Database("jdbc:stub:none", options={"driver": "Stub"}).has_table(spark, "cases")"""


def report(case_id, status, run_ts, record_no=None):
    return record(case_id, estado=status, run_ts=run_ts, record_no=record_no or case_id)


@pytest.mark.skipif(not which("javac"), reason="needs a Java compiler")
def test_first_statement_loads_jdbc_driver_from_spark_jars(tmp_path):
    (tmp_path / "Stub.java").write_text(STUB_CONNECTOR)
    subprocess.run(["javac", "Stub.java"], cwd=tmp_path, check=True)
    subprocess.run(["jar", "cf", "stub.jar", "Stub.class"], cwd=tmp_path, check=True)
    command = [sys.executable, "-c", STUB_JOB, str(Path(caselake.__file__).parents[1])]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=300
    )
    assert "SQLException: the stub was reached" in result.stderr
