import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tabfit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoint")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def lines_frame(spark, texts, start_id=1, **extra):
    """Landing-style rows (line_id, file_name, line_no, arrived_at, line[, extra...]) from texts."""
    rows = []
    for i, t in enumerate(texts):
        row = {"line_id": start_id + i, "file_name": "upload-1.txt", "line_no": i + 1, "arrived_at": None, "line": t}
        row.update({k: (v[i] if isinstance(v, list) else v) for k, v in extra.items()})
        rows.append(row)
    cols = ["line_id bigint", "file_name string", "line_no int", "arrived_at timestamp", "line string"]
    cols += [f"{k} string" for k in extra]
    schema = ", ".join(cols)
    order = [c.split()[0] for c in cols]
    return spark.createDataFrame([tuple(r[c] for c in order) for r in rows], schema)
