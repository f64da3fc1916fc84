"""Compare every deterministic query with its SQL equivalent."""

import pytest

from tests.support import assert_matches_sql
from threadlens.queries import catalog, equivalent_sql


@pytest.mark.parametrize(
    "sql_file", equivalent_sql.QUERY_FILES, ids=lambda path: path.stem
)
@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder", "empty_folder"])
def test_query_matches_equivalent_sql(spark, request, tables, sql_file):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(
        catalog.queries()[sql_file.stem](spark, folder), sql_file, folder
    )
