"""Fixtures that run each query against the smallest sample dataset and the edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.queries.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(spark, output_dir)
    return str(output_dir)


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def running_queries(request, spark, data_dir):
    """Run the module's selected queries concurrently, since planning dominates on small inputs."""
    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    queries = dict.fromkeys(item.callspec.params["query"] for item in module_tests)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        query: pool.submit(lambda q: q(spark, data_dir).toArrow(), query)
        for query in queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, query):
    """Return the result of the test's ``query`` as an Arrow table."""
    return running_queries[query].result()
