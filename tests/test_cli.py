import subprocess
import sys


def test_cli_runs_a_job(small_tables, tmp_path):
    out = tmp_path / "files"
    done = subprocess.run([sys.executable, "-m", "capturelake", "transfer_audit", small_tables, str(out),
                           "--master", "local[2]"], capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(p.suffix == ".parquet" for p in out.iterdir())
