"""The command line lists and runs named queries."""

import os

from ledgerlake.__main__ import available, main


def test_lists_queries(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "clean_transactions" in out and "stream_to_bronze" in out
    assert len(available()) >= 75


def test_runs_a_query_to_a_folder(spark, data_dir, scratch):
    out = os.path.join(scratch, "top")
    assert main(["run", "top_senders", "--tables", os.path.join(data_dir, "sf0.001"),
                 "--output", out, "--format", "json"]) == 0
    assert spark.read.json(out).count() == 10
    assert main(["run", "no_such_query", "--tables", data_dir]) == 2


def test_ingest_from_recorded_files(spark, data_dir, scratch):
    import shutil
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    shutil.copy(os.path.join(data_dir, "sf0.001", "transaction_messages.parquet"),
                os.path.join(inbox, "part-0.parquet"))
    lake = os.path.join(scratch, "lake")
    for _ in range(2):
        assert main(["ingest", "--source-folder", inbox, "--lakehouse", lake]) == 0
        assert main(["load", "--lakehouse", lake]) == 0
    total = sum(spark.read.parquet(f"{lake}/{table}").count() for table in ("bronze_transactions", "message_rejects"))
    assert total == spark.read.parquet(os.path.join(inbox, "part-0.parquet")).count()
    assert spark.read.parquet(f"{lake}/silver_transactions").count() > 0
