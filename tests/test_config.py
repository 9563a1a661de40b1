"""Test configuration files, stored configurations and command-line list parsing."""

import json
import sys
from pathlib import Path

import pytest

from tableferry import ParquetFolder, ReadLimits, WriteMode, stored_job
from tableferry.adhoc import split_list

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "examples" / "remote_job.toml"


@pytest.fixture
def config():
    return {
        "job": {"id": "nightly"},
        "source": {
            "hive": {"jdbcUrl": "jdbc:postgresql://host/db", "database": "shop"}
        },
        "target": {"hive": {"database": "copy"}},
        "tables": [{"source": "orders", "target": "orders", "columns": []}],
        "transfer": {"batchSize": 500, "parallelism": 4, "enableAudit": False},
    }


def section_of(config, path):
    *sections, key = path.split(".")
    for section in sections:
        config = config[int(section) if section.isdigit() else section]
    return config, key


def test_stored_specs_are_ordered_by_id_and_keep_their_settings(frame, caplog):
    specs_df = frame(
        [
            (9, "job", "shop", "B", "Mart", "b", ["*"], None, None, None, 10, 0, False),
            (
                2,
                "job",
                "shop",
                "A",
                "mart",
                "a",
                ["x"],
                "x > 1",
                ["x"],
                "APPEND",
                20,
                5,
                True,
            ),
            (1, "JOB", "shop", "C", "mart", "c", [], None, [], None, 10, 5, True),
        ],
        "spec_id bigint, job_id string, source_db string, source_table string, target_db string, "
        "target_table string, column_list array<string>, row_filter string, "
        "partition_cols array<string>, write_mode string, batch_size int, parallelism int, "
        "enable_audit boolean",
    )
    job, spec_ids = stored_job(specs_df, "job", ParquetFolder("unused"))
    assert spec_ids == [2, 9]
    assert [
        (spec.target, spec.mode, spec.limits, spec.audited) for spec in job.transfers
    ] == [
        ("mart.a", WriteMode.APPEND, ReadLimits(5, 20), True),
        ("mart.b", WriteMode.OVERWRITE, ReadLimits(1, 10), False),
    ]
    assert stored_job(specs_df, "misspelled", ParquetFolder("unused")).spec_ids == []
    assert "No stored entry belongs to job 'misspelled'" in caplog.text


@pytest.mark.parametrize(
    ("text", "parts"),
    [
        ("", []),
        (" a, b ,c", ["a", "b", "c"]),
        ("f(a, g(b, c)) AS d,e", ["f(a, g(b, c)) AS d", "e"]),
        ("'(,' AS a,`x,y`", ["'(,' AS a", "`x,y`"]),
    ],
)
def test_split_list_ignores_commas_in_quotes_and_parentheses(text, parts):
    assert split_list(text) == parts
