import json
import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    out = subprocess.run([sys.executable, "-m", "hourcast", *args], cwd=REPO, capture_output=True,
                         text=True, timeout=900, check=True).stdout
    return [json.loads(line) for line in out.splitlines() if line.startswith("{")]


def test_stages_run_from_the_command_line(sf0001, scratch):
    run = os.path.join(scratch, "run")
    ingest = _run("ingest", "--trips", f"{sf0001}/taxi_trips.parquet", "--zones", f"{sf0001}/taxi_zones.parquet",
                  "--out", run)
    assert ingest[0]["stage"] == "ingest" and ingest[0]["raw_rows"] > 0 and ingest[0]["zone_rows"] == 265
    feats = _run("features", "--out", run)
    assert feats[0]["stage"] == "features" and 0 < feats[0]["feature_rows"] <= feats[0]["demand_rows"]
    assert any(d.startswith("location_id=") for d in os.listdir(os.path.join(run, "feature_store")))
