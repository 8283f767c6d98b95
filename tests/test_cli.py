"""The command line runs a named job, or the word ranking by default."""

from __future__ import annotations

from tallyworks import __main__ as cli


def test_default_job_and_parameters(spark, sf001, capsys, monkeypatch):
    calls = []

    def fake_run(session, name, root, **params):
        calls.append((name, root, params))
        return spark.createDataFrame([(1, "x")], "total long, word string")

    monkeypatch.setattr(cli, "run", fake_run)
    assert cli.main([sf001, "k=3"]) == 0
    assert cli.main(["top_uris", sf001, "day=20240306", "k=5"]) == 0
    assert calls == [("top_words", sf001, {"k": 3}), ("top_uris", sf001, {"day": "20240306", "k": 5})]
    assert "total" in capsys.readouterr().out


def test_help_lists_jobs(capsys):
    assert cli.main(["--help"]) == 0
    assert "top_words" in capsys.readouterr().out
