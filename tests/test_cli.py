"""The command line lists the jobs and runs one over a folder of tables."""

import subprocess
import sys

from parkflow.__main__ import jobs


def test_every_listed_job_is_documented():
    listed = jobs()
    assert "availability_rows" in listed and "map_view_sizes" in listed
    assert all((fn.__doc__ or "").strip() for fn in listed.values())


def test_cli_lists_jobs():
    out = subprocess.run([sys.executable, "-m", "parkflow", "--list"], capture_output=True, text=True, check=True)
    assert "availability_rows:" in out.stdout


def test_cli_writes_a_job_result(spark, tables, scratch):
    subprocess.run([sys.executable, "-m", "parkflow", "slot_rows", tables, "--out", f"{scratch}/out",
                    "--master", "local[2]"], capture_output=True, text=True, check=True, timeout=600)
    assert spark.read.parquet(f"{scratch}/out").count() == spark.read.parquet(f"{tables}/lot_history.parquet").where(
        "dt = '2024-03-10T08:00:00Z'").count()
