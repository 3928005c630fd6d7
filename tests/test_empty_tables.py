from __future__ import annotations

import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.sources.tables import SCHEMAS
from tests.hostile import WIDE_SCHEMA
from tests.made_up import write_table


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema_ddl in {**SCHEMAS, "unemployment_wide": WIDE_SCHEMA}.items():
        write_table(folder, name, [], schema_ddl)
    return str(folder)


def test_load_fails_without_input_files(spark, empty):
    with pytest.raises(FileNotFoundError, match="no file gives nuances"):
        JOBS["load_warehouse_from_files"](spark, empty)
