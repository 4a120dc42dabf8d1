import os
import subprocess
import sys

from quire import cli
from quire.session import checkpoint_root
from quire.store import Store
from tests.conftest import sf


def test_batch_settle_and_compact_commands(spark, workdir, capsys):
    root = sf("sf0.001")
    assert cli.main(["ingest-batch", "--root", root, "--out", os.path.join(workdir, "i"), "--limit-bytes", "65536"]) == 0
    out = capsys.readouterr().out
    assert "success" in out
    pages = Store(spark, os.path.join(workdir, "i")).pages()
    found = pages.count()
    # A second run into the same store keeps the first one's pages and finds nothing new.
    assert cli.main(["ingest-batch", "--root", root, "--out", os.path.join(workdir, "i")]) == 0
    assert "success" not in capsys.readouterr().out and pages.count() == found > 0
    assert cli.main(["compact-ledger", "--root", root, "--out", os.path.join(workdir, "i")]) == 0
    assert cli.main(["repair", "--root", root, "--out", os.path.join(workdir, "i")]) == 0
    assert cli.main(["settle", "--root", root, "--out", os.path.join(workdir, "s")]) == 0
    assert "ack" in capsys.readouterr().out
    assert cli.main(["compact-ledger", "--root", root, "--out", os.path.join(workdir, "c")]) == 0
    assert "documents" in capsys.readouterr().out


def test_stream_command_once(spark, workdir):
    root = sf("sf0.001")
    inbox = os.path.join(workdir, "in")
    spark.read.parquet(os.path.join(root, "work_messages.parquet")).repartition(2).write.parquet(inbox)
    args = ["ingest-stream", "--root", root, "--messages", inbox, "--out", os.path.join(workdir, "o"),
            "--checkpoint", os.path.join(workdir, "ck"), "--once", "--files-per-trigger", "1"]
    left = os.listdir(checkpoint_root(spark).removeprefix("file:"))
    assert cli.main(args) == 0
    store = Store(spark, os.path.join(workdir, "o"))
    assert store.batches("messages") == [0, 1] and store.epochs() == {os.path.join(workdir, "ck"): 1}
    assert os.listdir(checkpoint_root(spark).removeprefix("file:")) == left


def test_session_follows_the_submitted_configuration():
    submitted = "--master local[2] --conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=400 pyspark-shell"
    code = "from quire.cli import _session as s; x = s(); print(x.sparkContext.master, x.conf.get('spark.sql.shuffle.partitions'))"
    done = subprocess.run(
        [sys.executable, "-c", code], env=os.environ | {"PYSPARK_SUBMIT_ARGS": submitted},
        cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))), capture_output=True, text=True, timeout=120,
    )
    assert done.stdout.split() == ["local[2]", "400"], done.stderr[-500:]
