import duckdb
import pytest


@pytest.fixture(scope="session")
def sql_over_documents():
    def run_query(data_dir, statement):
        with duckdb.connect() as connection:
            connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
                "documents"
            )
            return connection.sql(statement).fetchall()

    return run_query
