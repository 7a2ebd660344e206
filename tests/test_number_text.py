"""Text that is almost a number, and keys that come twice in a record."""

from __future__ import annotations

import json

import pytest

from conftest import landed
from snapfold.operators import checks, parse
from snapfold.operators.archive import Archive

RECORD = {"symbol": "A", "name": "a", "algo": "x", "currentBlocks": "12", "difficulty": "1.5", "reward": "2",
          "networkhashrate": "3", "avgHash": "4"}


@pytest.mark.parametrize("key", ["currentBlocks", "difficulty", "avgHash"])
def test_a_number_with_a_line_break_is_a_bad_number(spark, key):
    archive = Archive(landed(spark, [("f_1709251200.json", json.dumps([RECORD | {key: RECORD[key] + "\n"}]))]))
    assert [(r.verdict, r.reasons) for r in archive.manifest.collect()] == [("status_rejected", ["bad_number"])]
    assert [(r.field, r.kind, r.raw) for r in checks.check_payload(archive).collect()] == [
        (key, "bad_number", RECORD[key] + "\n")]
    read = parse.cast_integer if key == "currentBlocks" else parse.cast_decimal
    assert {r.field: r.ok for r in read(archive).collect()}[key] is False
    archive.unpersist()


def test_the_last_of_repeated_keys_counts(spark):
    text = json.dumps([RECORD])[:-2] + ', "currentBlocks": "13", "name": "b", "symbol": "B"}]'
    archive = Archive(landed(spark, [("f_1709251200.json", text)]))
    assert [(r.symbol, r.current_blocks) for r in parse.parse_network_status(archive).collect()] == [("B", 13)]
    record = parse.explode_payload(archive).first().record
    assert record == json.loads(text)[0]
    archive.unpersist()
