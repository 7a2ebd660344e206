"""Raw landed files: the batch reader and the file stream give the same tables.

The snapshot files are made up for the test and written to a fresh folder.
"""

from __future__ import annotations

import json
import os
import tempfile

from conftest import landed
from snapfold.operators import replay
from snapfold.operators.archive import Archive
from snapfold.plans import catchup, sinks
from snapfold.plans.loads import State
from snapfold.schemas import empty_table
from snapfold.sources.snapshots import read_landing_dir
from snapfold.streaming import ingest

T0 = 1709251200


def rec(symbol, blocks, name="N"):
    return {"symbol": symbol, "name": name, "algo": "scrypt", "currentBlocks": blocks,
            "difficulty": "1.5", "reward": "50", "networkhashrate": "0", "avgHash": 0}


def land(folder):
    snaps = [[rec("A", "1"), rec("B", "1")], [rec("A", "1"), rec("B", "2")], [],
             [rec("A", "2", "M")]]
    for i, records in enumerate(snaps):
        feed_dir = os.path.join(folder, "f", f"{i}")
        os.makedirs(feed_dir)
        path = os.path.join(feed_dir, f"f_{T0 + 3600 * i}.json")
        with open(path, "w") as fh:
            fh.write(json.dumps(records))
        os.utime(path, (T0 + 3600 * i + 5, T0 + 3600 * i + 5))
    tmp = os.path.join(folder, "f", "partial")
    os.makedirs(tmp)
    with open(os.path.join(tmp, f"f_{T0 + 99}.json.tmp"), "w") as fh:
        fh.write('[{"symbol": "A"')


def empty_state(spark):
    return State(*[empty_table(spark, t) for t in
                   ("currency", "currency_historical", "network_status",
                    "network_status_latest")])


def test_batch_and_stream_sources(spark):
    folder = tempfile.mkdtemp(prefix="landing-test-")
    land(folder)
    files = read_landing_dir(spark, folder)
    assert files.count() == 5
    a = Archive(files)
    assert a.manifest.count() == 4
    log = sorted((r.scrape_time, r.symbol, r.current_blocks)
                 for r in replay.replay_status_log(a).collect())
    # A and B first; B's change; A again after the empty snapshot.
    assert [(s, b) for _, s, b in log] == [("A", 1), ("B", 1), ("B", 2), ("A", 2)]
    root = tempfile.mkdtemp(prefix="landing-stream-")
    ingest.run_available(ingest.landing_stream(spark, folder, max_files=2),
                         ingest.ingest_handler(root, empty_state(spark)), f"{root}/_checkpoint")
    streamed = sinks.read_table(spark, root, "network_status")
    expected = catchup.catch_up(a, empty_state(spark))["network_status"]
    cols = ["feed", "scrape_time", "symbol", "current_blocks"]
    assert sorted(map(tuple, streamed.select(*cols).collect())) == \
        sorted(map(tuple, expected.select(*cols).collect()))
    # Several micro-batches ran, and the last latest table is the final snapshot.
    assert len({r.load_id for r in spark.read.parquet(f"{root}/_committed").collect()}) >= 2
    latest = sinks.read_table(spark, root, "network_status_latest")
    assert [(r.symbol, r.current_blocks) for r in latest.collect()] == [("A", 2)]


def test_a_stream_writes_one_file_a_day(spark, tmp_path):
    """However many tasks hold a day's snapshots, which here are made up."""
    day = 86_400
    files = landed(spark, [(f"f_{1709251200 + day * (i % 3) + i}.json", "[]") for i in range(60)]).repartition(6)
    root = str(tmp_path)
    ingest.ingest_handler(root, None)(files, 0)
    for folder in ("archive", "_seen"):
        days = sorted((tmp_path / folder / "load_id=1").glob("scrape_date=*"))
        assert [len(list(d.glob("*.parquet"))) for d in days] == [1, 1, 1]
    assert spark.read.parquet(f"{root}/archive/load_id=1").count() == 60
