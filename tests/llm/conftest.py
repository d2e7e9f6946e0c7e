import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = """document row lines words position length rank score labels fingerprint secrets label place copy
    n_tokens rejected found spans number root first offset""".split()


@pytest.fixture(scope="session")
def corpus_dir(sample_tables):
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the sample documents as a list of dicts."""
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def run_sql(corpus_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        yield lambda sql: connection.execute(sql).fetchall()


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a DataFrame from ``(doc_id, text)`` pairs.

    Extra columns are added to test for name collisions with the operators' own columns.
    """

    def create_df(rows, **extra_columns):
        columns = {
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in CLASHING_NAMES
        }
        columns |= {
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        }
        ids = pa.array([row[0] for row in rows], pa.int64())
        texts = pa.array([row[1] for row in rows], pa.string())
        return spark.createDataFrame(
            pa.table({"doc_id": ids, "text": texts, **columns})
        )

    return create_df
