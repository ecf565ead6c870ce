"""Check every deterministic job against a SQL or brute-force reference on the same tables."""

from functools import cache

import pytest

from modulelake.jobs import all_jobs
from modulelake.plain_sql import has_sql_statement, statement
from tests.brute_force import BruteForce
from tests.rough_tables import fuzz_tables
from tests.support import assert_same_rows, run_sql, write_tables

JOBS = all_jobs()
DETERMINISTIC_JOBS = [
    name for name in JOBS if has_sql_statement(name) or hasattr(BruteForce, name)
]

# Most other jobs depend on these, so they run on the fuzzed tables even without --thorough.
CORE_JOBS = [
    "download_manifest",
    "download_history",
    "version_folder_files",
    "validate_bible_modules",
    "validate_custom_layout",
    "validation_findings",
    "duplicate_keys",
    "accumulate_bible_modules",
    "merge_redelivered_verses",
]

SPARK_TYPES = {
    "int32": "int",
    "int64": "bigint",
    "bool": "boolean",
    "list<l: string>": "array<string>",
}


def pytest_generate_tests(metafunc):
    cases = {"given": DETERMINISTIC_JOBS, "damaged": CORE_JOBS}
    if metafunc.config.getoption("--thorough"):
        cases = dict.fromkeys(["given", "damaged", "empty"], DETERMINISTIC_JOBS)
    metafunc.parametrize(
        "tables, name",
        [(dataset, name) for dataset in cases for name in cases[dataset]],
    )


@pytest.fixture(scope="module")
def brute_force(data_dir, tmp_path_factory):
    dataset_dirs = {
        "given": data_dir,
        "damaged": fuzz_tables(data_dir, tmp_path_factory.mktemp("damaged"), seed=1),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
    return cache(
        lambda dataset: BruteForce(
            dataset_dirs[dataset], tmp_path_factory.mktemp("modules")
        )
    )


def test_job_matches_reference_result(spark, brute_force, tables, name):
    reference = brute_force(tables)
    result = JOBS[name](spark, reference.data_dir)
    if has_sql_statement(name):
        expected = run_sql(reference.data_dir, statement(name))
        arrow_types = [(field.name, str(field.type)) for field in expected.schema]
        assert result.dtypes == [
            (column, SPARK_TYPES.get(dtype, dtype)) for column, dtype in arrow_types
        ]
        assert_same_rows(result, expected.to_pylist())
    else:
        assert_same_rows(
            result, getattr(reference, name)(), worded=("errors", "attach_error")
        )
