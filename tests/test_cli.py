import os

import pytest

from spanscope.__main__ import find_job, main


def test_cli_runs_a_job(spark, data_root, capsys):
    main(["text_total_length", os.path.join(data_root, "sf0.001")])
    assert "total_length" in capsys.readouterr().out


def test_cli_rejects_unknown_job():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
